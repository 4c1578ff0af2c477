"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that meet each source's token target, the mix uses those that minimise the
relative entropy to sampling every document once. The dual problem has one Lagrange multiplier per source, and
its solution is an exponential tilting of the rates::

    rate = min(max_copies, exp(multiplier * size))

The constraints are on token counts, so a long document's rate deviates further from 1 than a short one's. Each
Newton step on the dual is a single aggregation, and only per-source aggregates are collected to the driver.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.frames import num_shuffle_partitions, unpack_row, pack_row
from stintwise.operators.groups import LargeGroups
from stintwise.operators.joins import join_parameters
from stintwise.workspace import collect_small, stage

Source = str | None
Weights = Mapping[Source, float]

_TOLERANCE = 1e-7
_MAX_STEPS = 200


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns the weights round-robin to sources in code point order, nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def token_targets(
    sizes: Mapping[Source, int], weights: Weights, total: float, max_copies: int
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_copies` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources,
        key=lambda name: (sizes[name] / weights[name], name is None, name),
    ):
        targets[source] = float(
            min(max_copies * sizes[source], total * weights[source] / remaining_weight)
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _with_source_values(df: DataFrame, **lookups: Mapping[Source, float]) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(["source string", *(f"{name} double" for name in lookups)])
    )
    rows = [
        (source, *(lookup.get(source) for lookup in lookups.values()))
        for source in set().union(*lookups.values())
    ]
    return join_parameters(df, rows, schema, ["source"])


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.lit(float(max_copies)), F.exp(F.col("multiplier") * F.col("size"))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


@dataclass
class _MultiplierSearch:
    """A source's current multiplier and the interval that brackets its optimum."""

    value: float
    low: float
    high: float

    def step(self, gradient: float, curvature: float) -> None:
        """Take a Newton step, falling back to bisection if the rate cap would push it outside the bracket."""
        self.low, self.high = (
            (self.low, self.value) if gradient > 0 else (self.value, self.high)
        )
        newton_estimate = (
            self.value - gradient / curvature if curvature > 0 else math.nan
        )
        self.value = (
            newton_estimate
            if self.low < newton_estimate < self.high
            else (self.low + self.high) / 2
        )


def _solve_dual(
    histogram: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    max_copies: int,
) -> dict[Source, float]:
    """Solve for each source's multiplier.

    Each document belongs to one source, so the Hessian is diagonal and all sources are updated at once.
    """
    multipliers, searches = {}, {}
    for source, target in targets.items():
        if 0 < target < max_copies * sizes[source]:
            searches[source] = _MultiplierSearch(
                0.0,
                min(0, math.log(target / sizes[source])) - 1,
                math.log(max_copies) + 1,
            )
        else:
            multipliers[source] = math.inf if target > 0 else -math.inf
    rate = _sampling_rate(max_copies)
    tokens = F.col("documents") * F.col("size") * rate
    slope = F.when(rate < max_copies, tokens * F.col("size")).otherwise(0.0)
    for _ in range(_MAX_STEPS):
        if not searches:
            return multipliers
        joined = _with_source_values(
            histogram,
            multiplier={name: search.value for name, search in searches.items()},
        )
        for source, expected, curvature in collect_small(
            joined.groupBy("source").agg(F.sum(tokens), F.sum(slope))
        ):
            if abs(expected - targets[source]) <= _TOLERANCE * targets[source]:
                # Round for reproducibility, since the last digits depend on summation order.
                multipliers[source] = float(f"{searches.pop(source).value:.8e}")
            else:
                searches[source].step(expected - targets[source], curvature)
    raise RuntimeError(
        f"Entropy balancing didn't converge for the sources {list(searches)}"
    )


def _sampling_priority(max_copies: int) -> Column:
    """Return a random priority for an extra copy, negative with probability equal to the rate's fractional part."""
    fraction = _sampling_rate(max_copies) % 1
    return F.when(
        fraction > 0,
        F.log(F.col("draw") / (1 - F.col("draw"))) - F.log(fraction / (1 - fraction)),
    )


def _rounding_cutoffs(df: DataFrame, max_copies: int) -> dict[Source, float]:
    """Return each source's priority cutoff for rounding sampling rates up.

    This is Pareto order sampling (Rosén, 1997) with a token budget: the documents rounded up account for the
    tokens in the fractional parts of all rates. Running totals are computed by range, so a source is not
    concentrated in a single task.
    """
    fractional_tokens = F.sum(_sampling_rate(max_copies) % 1 * F.col("size"))
    budgets = dict(
        collect_small(df.groupBy("source").agg(F.round(fractional_tokens, 3)))
    )
    priorities = stage(
        df.groupBy("source", _sampling_priority(max_copies).alias("priority"))
        .agg(F.sum("size").alias("size"))
        .filter(F.isnotnull("priority"))
    )
    groups = LargeGroups(("source",), num_shuffle_partitions(df.sparkSession))
    totals = _with_source_values(
        groups.with_running_totals(priorities, ["priority"], through=F.col("size")),
        budget=budgets,
    )
    rounded_up = totals.filter(F.col("through") - F.col("size") / 2 <= F.col("budget"))
    return dict(collect_small(rounded_up.groupBy("source").agg(F.max("priority"))))


def balance_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix, without shuffling the text.

    The total is `budget` times the corpus token count, as measured by `size`. It is allocated by `weights`: a
    mapping, or a function that builds one from the observed sources. Every row is returned with ``size``,
    ``source_size``, its source's ``target``, its ``rate``, ``copies`` (the rate rounded down or up) and ``taken``
    (copies times size); input columns with these names are overwritten. Each source is within half a document
    of its target, plus a relative tolerance of 1e-7. The result is independent of partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. A document with a null or
    non-positive size gets size 0 and no copies. Duplicate rows are each counted, but rows with the same id,
    source and size are rounded together as one document. Empty input returns an empty DataFrame.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget can't be negative, and max_copies must be at least 1"
        )
    source = F.col(source_col).cast("string")
    size = F.greatest(size.cast("long"), F.lit(0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "source", "size"), 12) + 0.5
    ) / 2.0**52
    packed_df = pack_row(docs, id=F.col(id_col), source=source, size=size).withColumn(
        "draw", uniform_draw
    )

    sampling_units = stage(packed_df.select("source", "size", "draw"))
    histogram = stage(
        sampling_units.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sizes = dict(
        collect_small(
            histogram.groupBy("source").agg(F.sum(F.col("documents") * F.col("size")))
        )
    )
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = token_targets(sizes, weights, budget * sum(sizes.values()), max_copies)
    multipliers = _solve_dual(histogram, sizes, targets, max_copies)
    cutoffs = _rounding_cutoffs(
        _with_source_values(sampling_units, multiplier=multipliers), max_copies
    )

    source_params = [
        (name, sizes[name], targets[name], multipliers[name], cutoffs.get(name))
        for name in sizes
    ]
    schema = StructType.fromDDL(
        "source string, source_size long, target double, multiplier double, cutoff double"
    )
    copies = F.floor(_sampling_rate(max_copies)) + F.when(
        _sampling_priority(max_copies) <= F.col("cutoff"), 1
    ).otherwise(0)
    return unpack_row(
        join_parameters(packed_df, source_params, schema, ["source"]),
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        rate=_sampling_rate(max_copies),
        copies=copies.cast("int"),
        taken=copies * F.col("size"),
    )


def explode_copies(mix: DataFrame) -> DataFrame:
    """Explode the output of `balance_sources` into one row per copy, with a zero-based index in ``copy``."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return mix.withColumn("copy", F.explode(copy_indices))
