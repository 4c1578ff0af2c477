"""A merge-on-read Parquet table with atomic upserts, for jobs that must recover from interrupted writes.

Parquet files are immutable, so each commit writes only its own rows to a new folder (a layer), then adds
a journal entry listing all layers and their partitions. Readers use the latest journal entry and keep the
latest row for each key, so they never see a partial commit.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence, Set
from functools import lru_cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.files import Journal, Location
from stintwise.operators.groups import top_n_per_group
from stintwise.operators.joins import join_groups, materialise_lookup
from stintwise.operators.sieve import sieve_matches
from stintwise.schemas import BIGINT, BOOLEAN, EVENT_KEYS, schema
from stintwise.session import max_broadcast_bytes, max_group_rows
from stintwise.workspace import collect_small, literal_table

Partition = tuple[int | str, ...]

# Compact layers only if none holds more than this fraction of their total rows, to limit write amplification.
_COMPACTION_RATIO = 1 / 3


class _Layer(NamedTuple):
    """A data folder, its row count per partition, and the partitions that have not been superseded."""

    folder: str
    written: dict[Partition, int]
    live: frozenset[Partition]

    @classmethod
    def from_json(cls, entry: list) -> "_Layer":
        folder, written, live = entry
        return cls(
            folder,
            {tuple(partition): count for partition, count in written},
            frozenset(map(tuple, live)),
        )

    def to_json(self) -> list:
        return [self.folder, sorted(self.written.items()), sorted(self.live)]


def _exclude_partitions(
    layers: Sequence[_Layer], partitions: Set[Partition]
) -> list[_Layer]:
    return [
        layer._replace(live=layer.live - partitions)
        for layer in layers
        if layer.live - partitions
    ]


def _select_partitions(
    layers: Sequence[_Layer], partitions: Set[Partition]
) -> list[_Layer]:
    return [
        layer._replace(live=layer.live & partitions)
        for layer in layers
        if layer.live & partitions
    ]


def _split_oldest_layers(layers: Sequence[_Layer]) -> tuple[list[_Layer], list[_Layer]]:
    base, deltas, seen = [], [], set()
    for layer in layers:
        base += _exclude_partitions([layer], seen)
        deltas += _select_partitions([layer], seen)
        seen |= layer.live
    return base, deltas


def _select_layers_to_compact(
    layers: Sequence[_Layer], max_layers: int
) -> list[_Layer]:
    """Select each partition's most recent layers of similar size, if there are more than `max_layers` of them."""
    selected = defaultdict(set)
    for partition in frozenset().union(*(layer.live for layer in layers)):
        sizes = {
            layer.folder: layer.written[partition]
            for layer in layers
            if partition in layer.live
        }
        while sizes and max(sizes.values()) > _COMPACTION_RATIO * sum(sizes.values()):
            del sizes[next(iter(sizes))]
        for folder in sizes if len(sizes) > max_layers else ():
            selected[folder].add(partition)
    return [
        layer._replace(live=frozenset(selected[layer.folder]))
        for layer in layers
        if layer.folder in selected
    ]


def _sql_literal(value: int | str) -> str:
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else str(value)
    )


class StoredTable:
    """A keyed table with atomic commits, versioned from 0. Supports one writer at a time.

    Committing an existing version is a no-op, which makes micro-batch replays idempotent. A table without
    `keys` is append-only. The `partition_by` columns must be non-null numbers or strings, and are treated
    as part of the key. Once a partition has more than `max_layers` small layers, they are compacted; its
    large layers are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = EVENT_KEYS,
        max_layers: int = 8,
    ) -> None:
        self.spark = spark
        self.columns = columns
        self.keys = tuple(keys)
        self.partition_by = tuple(partition_by)
        self.max_layers = max_layers
        self._data = Location(spark, path) / "data"
        self._journal = Journal(Location(spark, path) / "_journal")
        self._version = -1
        self._entry = lru_cache(maxsize=2)(self._journal.read)
        self._stored = schema(*columns, _version=BIGINT, _deleted=BOOLEAN)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        self._version = self._journal.newest(self._version)
        return self._version

    def read(self, partitions: Set[Partition] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        layers = self._layers()
        return self._current(
            layers if partitions is None else _select_partitions(layers, partitions)
        )

    def read_matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the current rows that match `df` on the partition columns and `keys`.

        Layers with no matching partition are pruned. A small key set is broadcast, so no stored rows are
        shuffled. For a large key set, stored rows are prefiltered and only candidate matches are shuffled.
        """
        if not self._layers():
            return self.read()
        keys = self._with_partition(keys)
        lookup = materialise_lookup(df.select(*keys).distinct())
        layers = _select_partitions(
            self._layers(), frozenset(self._partition_sizes(lookup.frame))
        )

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            if lookup.bytes > max_broadcast_bytes(self.spark):
                stored_df = sieve_matches(stored_df, lookup.frame, keys).suspects
            return lookup.join_to(stored_df, keys, "semi")

        return self._current(layers, filter_by_keys)

    def in_known_partitions(self, df: DataFrame) -> DataFrame:
        """Filter `df` to partitions that exist in the table. Rows in other partitions can't match a stored row."""
        existing = frozenset().union(*(layer.live for layer in self._layers()))
        partitions = literal_table(
            self.spark,
            existing,
            schema(*(self.columns[name] for name in self.partition_by)),
        )
        return join_groups(df, F.broadcast(partitions), self.partition_by, "semi")

    def changed_partitions(self, version: int) -> Set[Partition]:
        """Return the partitions written by a commit."""
        return frozenset(self._commit(version).written)

    def changed_rows(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a commit."""
        commit = self._commit(version)
        return self._current(_select_partitions([commit], commit.live))

    def merge(
        self,
        version: int,
        df: DataFrame,
        deleting: DataFrame | None = None,
        sort: bool = True,
    ) -> None:
        """Delete the keys in `deleting`, then upsert the rows of `df`.

        With ``sort=False``, rows are written in input order. This avoids spills, but makes data skipping less
        effective for partition reads if the input is not clustered by partition.
        """
        if version <= self.version:
            return
        commit = self._write(version, self._changes(df, deleting), sort)
        layers = [*self._layers(), commit]
        if to_compact := _select_layers_to_compact(layers, self.max_layers):
            compacted = {layer.folder: layer.live for layer in to_compact}
            layers = [
                layer._replace(live=layer.live - compacted.get(layer.folder, set()))
                for layer in layers
            ]
            layers.append(self._write(version, self._newest(self._scan(to_compact))))
        self._publish(version, commit, layers)

    def replace(
        self, version: int, df: DataFrame, partitions: Set[Partition] | None = None
    ) -> None:
        """Overwrite the given partitions with `df`, or the whole table by default."""
        if version <= self.version:
            return
        commit = self._write(version, self._changes(df))
        retained_layers = (
            []
            if partitions is None
            else _exclude_partitions(self._layers(), partitions)
        )
        self._publish(version, commit, [*retained_layers, commit])

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit. Cleanup is left to the owner's retention policy."""
        referenced = (
            [*self._layers(), self._commit(self.version)] if self.version >= 0 else []
        )
        unused = set(self._data.names()) - {layer.folder for layer in referenced}
        return [(self._data / name).path for name in sorted(unused)]

    def _layers(self) -> list[_Layer]:
        return [
            _Layer.from_json(layer)
            for layer in self._entry(self.version).get("layers", [])
        ]

    def _commit(self, version: int) -> _Layer:
        return _Layer.from_json(self._entry(version)["commit"])

    def _publish(self, version: int, commit: _Layer, layers: Sequence[_Layer]) -> None:
        layer_entries = [layer.to_json() for layer in layers if layer.live]
        self._journal.add(
            version, {"commit": commit.to_json(), "layers": layer_entries}
        )

    def _with_partition(self, keys: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*self.partition_by, *keys]))

    def _partition_sizes(self, df: DataFrame) -> dict[Partition, int]:
        return {
            row[:-1]: row[-1]
            for row in collect_small(df.groupBy(*self.partition_by).count())
        }

    def _changes(self, df: DataFrame, deleting: DataFrame | None = None) -> DataFrame:
        columns = (F.col(field.name).cast(field.dataType) for field in self.columns)
        upserts = df.select(*columns, F.lit(False).alias("_deleted"))
        if deleting is None:
            return upserts
        tombstones = deleting.select(
            *self._with_partition(self.keys), F.lit(True).alias("_deleted")
        )
        return upserts.unionByName(tombstones, allowMissingColumns=True)

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, including tombstones."""
        keys = self._with_partition(self.keys)
        return (
            top_n_per_group(changes, keys, [F.desc("_version"), "_deleted"])
            if self.keys
            else changes
        )

    def _write(self, version: int, changes: DataFrame, sort: bool = True) -> _Layer:
        folder = f"{version:010d}-{uuid.uuid4().hex}"
        # Sorting lets readers use Parquet statistics to skip other partitions in the same layer.
        df = changes.sortWithinPartitions(*self.partition_by) if sort else changes
        df.withColumn("_version", F.lit(version).cast(BIGINT)).write.parquet(
            (self._data / folder).path
        )
        sizes = self._partition_sizes(self._files([folder]))
        return _Layer(folder, sizes, frozenset(sizes))

    def _files(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(
            *((self._data / folder).path for folder in folders)
        )

    def _scan(self, layers: Sequence[_Layer]) -> DataFrame:
        """Read all row versions from the layers' live partitions."""
        folders = defaultdict(list)
        for layer in layers:
            literals = (
                map(_sql_literal, partition) for partition in sorted(layer.live)
            )
            predicates = (
                " AND ".join(map("{} = {}".format, self.partition_by, values))
                for values in literals
            )
            folders[
                (
                    "true"
                    if layer.live == layer.written.keys()
                    else " OR ".join(predicates)
                )
            ].append(layer.folder)
        scans = [
            self._files(names).filter(condition) for condition, names in folders.items()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else literal_table(self.spark, [], self._stored)
        )

    def _current(
        self,
        layers: Sequence[_Layer],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest version of each non-deleted row, optionally restricted by `key_filter`.

        A partition's base (oldest) layer is usually by far its largest, so it is only anti-joined against the keys
        of the later delta layers. Without `key_filter`, a base too large for one task is prefiltered before the join.
        """

        def scan(subset: Sequence[_Layer]) -> DataFrame:
            return key_filter(self._scan(subset)) if key_filter else self._scan(subset)

        base, deltas = _split_oldest_layers(layers) if self.keys else (layers, [])
        df = scan(base)
        if deltas:
            keys = self._with_partition(self.keys)
            changes = scan(deltas)
            resolved = self._newest(changes)
            size = sum(layer.written[part] for layer in base for part in layer.live)
            if not key_filter and size > max_group_rows(self.spark):
                df, unchanged = sieve_matches(df, changes, keys)
                resolved = unchanged.union(resolved)
            df = join_groups(df, changes.select(*keys), keys, "anti").union(resolved)
        return df.filter(~F.col("_deleted")).drop("_version", "_deleted")
