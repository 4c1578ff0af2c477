"""Named queries over a data folder. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A query that runs a whole job writes its files to a scratch folder; `stintwise.plans` has the same jobs
with a configurable output folder. Queries that can be expressed in plain SQL have a ``.sql`` file of the
same name alongside them, in DuckDB's dialect. The tests verify that both produce the same result.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def equivalent_sql(name: str) -> str:
    """Build a single statement from a SQL file, with its transitive ``-- uses:`` dependencies as CTEs."""
    files, ctes = sql_files(), {}

    def add_cte(relation: str) -> None:
        sql = files[relation].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(relation, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
