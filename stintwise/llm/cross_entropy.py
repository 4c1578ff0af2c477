"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two word bigram models are fitted: the target model on the documents flagged as in-target, and the background
model on all documents. They share a vocabulary, smoothing and total weight: background counts are scaled down to
the target's total, so that neither model benefits from more training data. With counts c, N tokens and V words::

    P(w | v) = (c(v, w) + smoothing * P(w)) / (c(v) + smoothing)        P(w) = (c(w) + 1) / (N + V)

Scoring is leave-one-out: a document's own counts are excluded, so target membership gives no advantage in itself.

The vocabulary and the bigram table grow with the corpus, so they stay on the executors. Documents are packed into
chunks. Each chunk pre-aggregates its word counts and sends them to hash-partitioned shards, which respond with
word ids and corpus-wide totals. Bigrams are handled the same way. A frequent word or bigram therefore costs only
one entry per chunk. Entries are shuffled as packed arrays rather than individual rows. The encoding is
variable-length, so frequent words get the smallest ids, and the first word id of each bigram is delta-encoded.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    slices,
    segment_sums,
    sanitise_text,
)
from stintwise.llm.frames import num_shuffle_partitions
from stintwise.llm.packing import (
    pack,
    pack_ascending,
    pack_varying,
    unpack,
    unpack_ascending,
    unpack_varying,
)
from stintwise.llm.perfect_hash import mix64
from stintwise.workspace import stage

_UNKNOWN, _FIRST_WORD = 0, 1
# Sentinel hash for the end-of-document token. It sorts before every word hash.
_BOUNDARY = 0
_MAX_HASH = (1 << 63) - 1
_MODELS = ("target", "background")
_CHUNK_TEXT_BYTES = 4 << 20
_SHARD_TOKENS = 2_000_000
_PACKERS = {
    "hashes": pack,
    "firsts": pack_ascending,
    "seconds": pack_varying,
} | dict.fromkeys(_MODELS, pack_varying)


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of the boundary and lower-cased words, and each word's hash index and text index."""
    split = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(pc.list_flatten(split))
    words = pc.utf8_lower(encoded.dictionary).cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )
    hashes, hash_idx = np.unique(
        np.append(hashes.view(np.int64) & _MAX_HASH, _BOUNDARY), return_inverse=True
    )
    word_idx = encoded.indices.to_numpy()
    doc_idx = pc.list_parent_indices(split).to_numpy()
    non_empty = (pc.binary_length(words).to_numpy() > 0)[word_idx]
    return hashes, hash_idx[word_idx[non_empty]], doc_idx[non_empty]


def _build_chunks(rows: DataFrame) -> DataFrame:
    """Pack documents into rows of a few megabytes, as indices into ``hashes`` with a boundary after each document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _CHUNK_TEXT_BYTES):
            hashes, hash_idx, doc_idx = _tokenise(batch["text"])
            n_words = np.bincount(doc_idx, minlength=len(batch))
            offsets = np.array([0, len(batch)])
            tokens = np.insert(
                hash_idx, np.cumsum(n_words), np.searchsorted(hashes, _BOUNDARY)
            )
            packed = {
                "wanted": batch["wanted"].to_numpy(),
                "lengths": n_words + 1,
                "tokens": tokens,
                "hashes": hashes,
            }
            columns = {
                "ids": to_list_array(batch["id"], offsets),
                "size": [len(tokens)],
            }
            yield pa.record_batch(
                columns | {name: pack(values) for name, values in packed.items()}
            )

    ids_schema = rows.select(F.array("id").alias("ids")).schema
    payload_schema = StructType.fromDDL(
        "size long, wanted binary, lengths binary, tokens binary, hashes binary"
    )
    schema = StructType([*ids_schema, *payload_schema])
    return stage(
        rows.mapInArrow(encode, schema.toNullable()).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
    )


class _Chunk(NamedTuple):
    """Per-token arrays: the token, the previous token, the document index, and the document's in-target flag."""

    tokens: np.ndarray
    contexts: np.ndarray
    documents: np.ndarray
    wanted: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> "_Chunk":
        in_target, lengths, tokens = (
            unpack(table[name][row : row + 1])[0]
            for name in ("wanted", "lengths", "tokens")
        )
        doc_idx = np.repeat(np.arange(len(lengths)), lengths)
        return cls(tokens, np.roll(tokens, 1), doc_idx, in_target.astype(bool)[doc_idx])

    def with_one_unknown(self, word_ids: np.ndarray) -> "_Chunk":
        """Replace all unknown words with the first one. `word_ids` holds the global id of each word in the chunk."""
        is_unknown = word_ids == _UNKNOWN
        tokens = np.where(is_unknown[self.tokens], is_unknown.argmax(), self.tokens)
        return self._replace(tokens=tokens, contexts=np.roll(tokens, 1))

    def bigrams(
        self, word_ids: np.ndarray, shards: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return both word ids and the shard of each distinct bigram, and the index of the bigram ending at each token.

        Bigrams are sorted by shard, then by first word id.
        """
        keys, bigram_idx = np.unique(
            word_ids[self.contexts] * len(word_ids) + self.tokens, return_inverse=True
        )
        firsts = keys // len(word_ids)
        seconds = word_ids[keys % len(word_ids)]
        hashes = mix64(mix64(firsts.view(np.uint64)) + seconds.view(np.uint64))
        shard_ids = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (
            firsts[order],
            seconds[order],
            shard_ids[order],
            inverse_order[bigram_idx],
        )

    def counts(self, ngram_idx: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return target and background counts for each index below `size`. `ngram_idx` has one entry per token."""
        return np.bincount(ngram_idx[self.wanted], minlength=size), np.bincount(
            ngram_idx, minlength=size
        )

    def repeats(self, ngram_idx: np.ndarray) -> np.ndarray:
        """Return the within-document frequency of each token's n-gram."""
        _, inverse, counts = np.unique(
            self.documents << 32 | ngram_idx, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def _build_shard_requests(
    chunk: int, shard_ids: np.ndarray, **entries: np.ndarray
) -> pa.RecordBatch:
    """Pack a chunk's entries into one row per shard. The entries must already be sorted by shard."""
    unique_shards, sizes = np.unique(shard_ids, return_counts=True)
    columns = {
        "chunk": np.full(len(unique_shards), chunk),
        "shard": unique_shards.astype(np.int64),
    }
    packed = {
        name: _PACKERS[name](values, lengths_to_offsets(sizes))
        for name, values in entries.items()
    }
    return pa.record_batch(columns | packed)


def _word_totals(
    chunks: DataFrame, min_count: int, shards: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return global word ids and corpus-wide counts per chunk and shard, in the order of the chunk's hashes.

    Also return the number of ``known`` words, including the boundary, and each model's total and unknown token counts.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            chunk, (hashes, _) = _Chunk.read(batch, row), unpack(
                batch["hashes"][row : row + 1]
            )
            counts = dict(zip(_MODELS, chunk.counts(chunk.tokens, len(hashes))))
            shard_ids = hashes // (_MAX_HASH // shards + 1)
            yield _build_shard_requests(
                batch["chunk"][row].as_py(), shard_ids, hashes=hashes, **counts
            )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        requested_hashes, offsets = unpack(requests["hashes"])
        hashes, inverse = np.unique(requested_hashes, return_inverse=True)
        totals = {
            name: np.bincount(inverse, unpack_varying(requests[name])[0]).astype(
                np.int64
            )
            for name in _MODELS
        }
        in_vocab = (totals["target"] >= max(min_count, 1)) | (hashes == _BOUNDARY)
        ranks = np.empty(len(hashes), np.int64)
        ranks[np.argsort(-totals["background"] * in_vocab, kind="stable")] = np.arange(
            len(hashes)
        )
        # Interleave ids across shards, so that no shard needs the vocabulary sizes of the others.
        word_ids = _FIRST_WORD + ranks * shards + requests["shard"][0].as_py()
        columns = {"chunk": requests["chunk"], "shard": requests["shard"]}
        columns["numbers"] = pack_varying(
            np.where(in_vocab, word_ids, _UNKNOWN)[inverse], offsets
        )
        stats = {"known": in_vocab.sum()}
        for name, counts in totals.items():
            columns[name] = pack_varying((counts * in_vocab)[inverse], offsets)
            stats |= {
                f"{name}_all": counts.sum(),
                f"{name}_unknown": counts[~in_vocab].sum(),
            }
        is_first_row = np.arange(len(requests)) == 0
        return pa.table(
            columns | {name: is_first_row * value for name, value in stats.items()}
        )

    stat_cols = [
        "known",
        *(f"{name}_{suffix}" for name in _MODELS for suffix in ("all", "unknown")),
    ]
    schema = "chunk long, shard long, numbers binary, target binary, background binary"
    schema += "".join(f", {name} long" for name in stat_cols)
    requests = chunks.mapInArrow(
        build_requests,
        "chunk long, shard long, hashes binary, target binary, background binary",
    )
    responses = stage(requests.groupBy("shard").applyInArrow(aggregate_shard, schema))
    corpus_stats = responses.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in stat_cols)
    ).first()
    return responses.drop(*stat_cols), corpus_stats.asDict()


def _bigram_totals(
    chunks: GroupedData, word_totals: DataFrame, shards: int
) -> DataFrame:
    """Return corpus-wide bigram counts per chunk and shard, in the order of `_Chunk.bigrams`."""

    def build_requests(packed: pa.Table, words: pa.Table) -> pa.Table:
        word_ids, _ = unpack_varying(words.sort_by("shard")["numbers"])
        chunk = _Chunk.read(packed).with_one_unknown(word_ids)
        firsts, seconds, shard_ids, bigram_idx = chunk.bigrams(word_ids, shards)
        counts = dict(zip(_MODELS, chunk.counts(bigram_idx, len(shard_ids))))
        return pa.table(
            _build_shard_requests(
                packed["chunk"][0].as_py(),
                shard_ids,
                firsts=firsts,
                seconds=seconds,
                **counts,
            )
        )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        (firsts, offsets), (seconds, _) = unpack_ascending(
            requests["firsts"]
        ), unpack_varying(requests["seconds"])
        # Re-encode to shard-local ids, so that two words fit in one 64-bit key for any vocabulary size.
        firsts, seconds = (
            pc.dictionary_encode(word_ids).indices.to_numpy()
            for word_ids in (firsts, seconds)
        )
        _, inverse = np.unique(
            firsts.astype(np.int64) << 32 | seconds, return_inverse=True
        )
        columns = {"chunk": requests["chunk"], "shard": requests["shard"]}
        for name in _MODELS:
            columns[name] = pack_varying(
                np.bincount(inverse, unpack_varying(requests[name])[0])[inverse],
                offsets,
            )
        return pa.table(columns)

    requests = chunks.cogroup(word_totals.drop(*_MODELS).groupBy("chunk")).applyInArrow(
        build_requests,
        "chunk long, shard long, firsts binary, seconds binary, target binary, background binary",
    )
    return requests.groupBy("shard").applyInArrow(
        aggregate_shard, "chunk long, shard long, target binary, background binary"
    )


def _score_chunks(
    chunks: DataFrame, min_count: int, smoothing: float, ids: StructType
) -> DataFrame:
    (n_tokens,) = chunks.agg(F.zeroifnull(F.sum("size"))).first()
    shards = max(
        math.ceil(n_tokens / _SHARD_TOKENS),
        2 * num_shuffle_partitions(chunks.sparkSession),
    )
    word_totals, corpus_stats = _word_totals(chunks, min_count, shards)
    vocab_size = corpus_stats["known"] + 1

    def compute_entropies(packed: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("shard")
        unigrams, bigrams = (
            totals.filter(predicate(totals["numbers"]))
            for predicate in (pc.is_valid, pc.is_null)
        )
        word_ids, _ = unpack_varying(unigrams["numbers"])
        chunk = _Chunk.read(packed).with_one_unknown(word_ids)
        bigram_idx = chunk.bigrams(word_ids, shards)[-1]
        lengths, word_tf, bigram_tf = np.bincount(chunk.documents), *map(
            chunk.repeats, (chunk.tokens, bigram_idx)
        )
        columns = {"id": packed["ids"][0].values, "n_tokens": lengths}
        models = (
            ("target", chunk.wanted, 1.0),
            ("background", True, corpus_stats["target_all"] / n_tokens),
        )
        for name, in_model, weight in models:
            counts = np.where(
                word_ids == _UNKNOWN,
                corpus_stats[f"{name}_unknown"],
                unpack_varying(unigrams[name])[0],
            )
            bigram = weight * (
                unpack_varying(bigrams[name])[0][bigram_idx] - in_model * bigram_tf
            )
            word = weight * (counts[chunk.tokens] - in_model * word_tf)
            context = weight * (counts[chunk.contexts] - in_model * np.roll(word_tf, 1))
            total = weight * (
                corpus_stats[f"{name}_all"] - in_model * lengths[chunk.documents]
            )
            losses = -np.log2(
                (bigram + smoothing * (word + 1) / (total + vocab_size))
                / (context + smoothing)
            )
            columns[f"{name}_entropy"] = (
                segment_sums(losses, lengths_to_offsets(lengths)) / lengths
            )
        return pa.table(columns)

    # Both passes over the chunks read the same columns, so Spark reuses the shuffle.
    grouped = chunks.drop("size", "hashes").groupBy("chunk")
    ngram_totals = word_totals.unionByName(
        _bigram_totals(grouped, word_totals, shards), allowMissingColumns=True
    )
    schema = StructType(
        [
            *ids,
            *StructType.fromDDL(
                "n_tokens long, target_entropy double, background_entropy double"
            ),
        ]
    )
    return grouped.cogroup(ngram_totals.groupBy("chunk")).applyInArrow(
        compute_entropies, schema
    )


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    *,
    min_count: int = 2,
    smoothing: float = 500.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, cross-entropy in bits per token under each model, and their difference.

    ``score`` is ``target_entropy`` minus ``background_entropy``, so lower means closer to the target. To target
    texts from outside the corpus, add them to `docs`. Tokens are lower-cased words split on ASCII whitespace,
    plus an end-of-document token. The vocabulary has no size limit and holds every word that occurs at least
    `min_count` times in the target; all other words are counted and scored as a single unknown word.

    Null or blank text has only the end token, and a null `in_target` is treated as false. Duplicate rows are each
    counted and scored; ids are only passed through, so they may be null. If the target is empty, every score is 0.
    Other columns are ignored, and empty input gives an empty result.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    target_flag = F.when(in_target, 1).otherwise(0)
    rows = docs.select(
        F.col(id_col).alias("id"),
        sanitise_text(text_col).alias("text"),
        target_flag.alias("wanted"),
    )
    scored = _score_chunks(
        _build_chunks(rows), min_count, smoothing, rows.select("id").schema
    )
    difference = F.col("target_entropy") - F.col("background_entropy")
    return scored.withColumn("score", difference).withColumnRenamed("id", id_col)
