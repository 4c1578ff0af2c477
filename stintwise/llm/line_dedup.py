"""Remove duplicate blocks of lines by aligning pairs of overlapping documents.

Documents that share a rare line are candidates for alignment. Each document containing such a line is paired with
the previous and the first document containing it. The pair's line hashes are aligned with patience diff, and both
common and moved blocks are removed from the later document. For frequent lines, such as those of a page copied a
million times, each document is paired only with the first, which an aggregation finds without collecting the
others. The number of pairs is therefore linear in the shared lines, and a line's first occurrence is always kept.

Pairwise alignment can miss a block with short lines, because its lines may first occur separately or the diff may
split it. To catch these, the shortest runs that start or end at a short line and meet the minimum block length are
also hashed, and removed from all but the first document containing them. Together with the long lines, these runs
cover every duplicate block, regardless of how many documents contain it.

Only line hashes and lengths are shuffled to find and align the pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.batches import flatten_lists, lengths_to_offsets, slices
from stintwise.llm.frames import skew_aware_join, unpack_row, pack_row
from stintwise.llm.patience import duplicate_blocks
from stintwise.llm.perfect_hash import mix64
from stintwise.operators.joins import join_summary
from stintwise.workspace import stage

_PADDING = " \t\r\x0b\x0c"
_SLICE_LINES = 200_000


def _hash_lines(df: DataFrame) -> DataFrame:
    """Return the ``hashes``, lengths (``chars``) and line ``numbers`` of each document's non-blank lines."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hashes"),
            F.length(line).alias("chars"),
            line_number.alias("numbers"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    lines = F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["chars"] > 0
    )
    lines_df = df.filter(F.isnotnull("text")).select("doc", lines.alias("lines"))
    return lines_df.select(
        "doc", "lines.hashes", "lines.chars", "lines.numbers"
    ).distinct()


def _find_candidate_pairs(hashed_docs: DataFrame, rare_holders: int) -> DataFrame:
    """Pair each ``doc`` with the ``earlier`` documents to align it against."""
    doc_lines = hashed_docs.select(
        "doc", F.explode(F.array_distinct("hashes")).alias("line")
    )
    line_stats = doc_lines.groupBy("line").agg(
        F.min("doc").alias("earlier"), F.count("*").alias("holders")
    )
    shared_lines = stage(
        skew_aware_join(
            doc_lines, line_stats.filter(F.col("holders") > 1), "line", "doc"
        )
    )
    previous_doc = F.lag("doc").over(Window.partitionBy("line").orderBy("doc"))
    adjacent_pairs = shared_lines.filter(F.col("holders") <= rare_holders).select(
        "doc", previous_doc.alias("earlier")
    )
    return (
        adjacent_pairs.union(shared_lines.select("doc", "earlier"))
        .filter(F.col("earlier") < F.col("doc"))
        .distinct()
    )


def _shortest_runs(
    lengths: np.ndarray, offsets: np.ndarray, min_chars: int
) -> tuple[np.ndarray, ...]:
    """Find the shortest runs of at least `min_chars` characters that start or end at each line shorter than that.

    Returns the document index, start and exclusive end of each run.
    """
    char_offsets = lengths_to_offsets(lengths)
    short_lines = np.flatnonzero(lengths < min_chars)
    run_ends = np.searchsorted(char_offsets, char_offsets + min_chars)
    run_starts = (
        np.searchsorted(
            char_offsets, char_offsets[short_lines + 1] - min_chars, side="right"
        )
        - 1
    )
    is_new = (run_starts >= 0) & (
        (lengths[run_starts] >= min_chars) | (run_ends[run_starts] != short_lines + 1)
    )
    starts = np.append(short_lines, run_starts[is_new])
    ends = np.append(run_ends[short_lines], short_lines[is_new] + 1)
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    within_doc = ends <= offsets[doc_indices + 1]
    return doc_indices[within_doc], starts[within_doc], ends[within_doc]


def _run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash for each run of line hashes."""
    combined = np.zeros(len(starts), np.uint64)
    active = np.arange(len(starts))
    offset = 0
    while len(active := active[starts[active] + offset < ends[active]]):
        combined[active] = mix64(
            combined[active] + hashes[starts[active] + offset].view(np.uint64)
        )
        offset += 1
    return combined.view(np.int64)


def _find_duplicate_runs(hashed_docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the ``doc`` and line numbers (``lines``) of the `_shortest_runs` that occur in an earlier document."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "hashes", _SLICE_LINES):
            hashes, offsets = flatten_lists(batch["hashes"])
            lengths, line_numbers = (
                flatten_lists(batch[name])[0] for name in ("chars", "numbers")
            )
            doc_indices, starts, ends = _shortest_runs(
                lengths, offsets, min_block_chars
            )
            columns = {
                "doc": batch["doc"].take(doc_indices),
                "run": _run_hashes(hashes, starts, ends),
            }
            yield pa.record_batch(
                columns
                | {"first": line_numbers[starts], "last": line_numbers[ends - 1]}
            )

    schema = StructType(
        [
            hashed_docs.schema["doc"],
            *StructType.fromDDL("run long, first int, last int"),
        ]
    )
    runs = stage(hashed_docs.mapInArrow(hash_runs, schema))
    run_stats = runs.groupBy("run").agg(
        F.min("doc").alias("earlier"), F.count("*").alias("copies")
    )
    shared_runs = skew_aware_join(
        runs, run_stats.filter(F.col("copies") > 1), "run", "doc"
    )
    return shared_runs.filter(F.col("earlier") < F.col("doc")).select(
        "doc", F.sequence("first", "last").alias("lines")
    )


def _find_duplicate_lines(
    hashed_docs: DataFrame, pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return each ``doc`` that has duplicate lines, with their sorted line numbers in ``removed``."""

    def find_lines_to_remove(pair: pa.StructScalar) -> list[int]:
        original, hashes, lengths, line_numbers = (
            column.values.to_numpy().tolist() for column in pair.values()
        )
        blocks = (
            block
            for block in duplicate_blocks(original, hashes)
            if sum(lengths[i] for i in block) >= min_block_chars
        )
        return [
            line
            for block in blocks
            for line in range(line_numbers[block[0]], line_numbers[block[-1]] + 1)
        ]

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.array(
                map(find_lines_to_remove, batch["pair"]), pa.list_(pa.int32())
            )
            yield pa.record_batch({"doc": batch["doc"], "lines": lines})

    originals = hashed_docs.select(
        F.col("doc").alias("earlier"), F.col("hashes").alias("original")
    )
    joined = skew_aware_join(pairs, originals, "earlier", "doc").join(
        hashed_docs, "doc"
    )
    aligned = joined.select(
        "doc", F.struct("original", "hashes", "chars", "numbers").alias("pair")
    ).mapInArrow(
        align_pairs, joined.select("doc", F.col("numbers").alias("lines")).schema
    )
    lines = aligned.union(_find_duplicate_runs(hashed_docs, min_block_chars)).select(
        "doc", F.explode("lines").alias("line")
    )
    return lines.groupBy("doc").agg(
        F.sort_array(F.collect_set("line")).alias("removed")
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Wrap in a single-element array so the text is split once, rather than once per remaining line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def remove_duplicate_lines(
    docs: DataFrame,
    *,
    min_block_chars: int = 20,
    rare_holders: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate blocks from each row's text and list their zero-based line numbers in ``removed_lines``.

    Lines are split on line feeds and compared after trimming ASCII whitespace. A line is rare if it occurs in
    at most `rare_holders` documents. A block must have at least `min_block_chars` characters, so coincidental
    matches such as a lone brace are kept, while a line of that length is kept only in the first document
    containing it. Blank lines never match and are removed only from inside a block. Lines repeated within a
    document are kept if no earlier document contains them.

    Documents are ordered by id (nulls first), then by text hash. Rows with the same id and text are treated as
    one document and get the same result. Null text stays null, and a fully duplicated text becomes empty. Other
    columns pass through, but an existing ``removed_lines`` is overwritten. Empty input returns an empty DataFrame.
    """
    doc_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    packed_df = pack_row(docs, doc=doc_key, text=F.col(text_col))
    hashed_docs = stage(_hash_lines(packed_df))
    duplicates = _find_duplicate_lines(
        hashed_docs,
        stage(_find_candidate_pairs(hashed_docs, rare_holders)),
        min_block_chars,
    )
    text, removed = F.col("text"), F.col("removed")
    return unpack_row(
        join_summary(packed_df, duplicates, ["doc"]),
        **{
            text_col: F.when(removed.isNull(), text).otherwise(
                _remove_lines(text, removed)
            )
        },
        removed_lines=F.coalesce(removed, F.array().cast("array<int>")),
    )
