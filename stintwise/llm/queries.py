"""Named queries over a data directory. Each applies one corpus operator to a whole table.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.batches import map_column
from stintwise.llm.bpe import BytePairCodec
from stintwise.llm.cross_entropy import cross_entropy_difference
from stintwise.llm.exact_search import IntegerInnerProduct, exact_top_k, is_finite
from stintwise.llm.language_id import identify_languages
from stintwise.llm.learned_index import build_index
from stintwise.llm.line_dedup import remove_duplicate_lines
from stintwise.llm.mixing import balance_sources, cyclic_weights, word_count
from stintwise.llm.quality import RuleEnsemble, fit_rule_ensemble
from stintwise.llm.simhash import find_near_duplicate_groups
from stintwise.llm.text_likelihood import train_text_model
from stintwise.llm.token_store import write_token_store
from stintwise.llm.word_cache import resolve_tokenizer_path
from stintwise.operators.joins import join_summary
from stintwise.workspace import create_scratch_folder

QUALITY_THRESHOLD = 0.3
SIMHASH_SETTINGS = {"shingle_words": 4, "max_distance": 4}
MIX_SETTINGS = {"weights": cyclic_weights(3, 1, 2), "budget": 1.5, "max_copies": 2}
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# DuckDB SQL equivalent of `top_inner_products`.
TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(1024 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM products
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% held-out test split. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Fit the quality classifier on the documents that have a label in `data_dir` and are not held out."""
    return fit_rule_ensemble(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def _sample_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    mix = balance_sources(
        read_table(spark, data_dir, "documents"),
        word_count(F.col("text")),
        **MIX_SETTINGS,
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and web page (``page_id``). The other id is null.

    The text model is trained on the documents' own labels. A document's source is used as its host.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_text_model(docs)
    doc_languages = identify_languages(
        docs, model, markup=False, id_col="doc_id", url_col="source", html_col="text"
    )
    page_languages = identify_languages(read_table(spark, data_dir, "pages"), model)
    return doc_languages.unionByName(page_languages, allowMissingColumns=True).drop(
        "probabilities"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, comparing documents labelled good with the whole corpus."""
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        join_summary(docs, labels.filter("good"), ["doc_id"]), F.col("good")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_SETTINGS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets `QUALITY_THRESHOLD`."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = quality_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then read each back by key and return its offset and checksum."""

    def compute_checksums(documents: pa.Array) -> list[pa.Array]:
        token_ids = [document.values.to_numpy().astype("<u4") for document in documents]
        return [
            pa.array(map(len, token_ids), pa.int64()),
            pa.array(map(zlib.crc32, token_ids), pa.int64()),
        ]

    docs = read_table(spark, data_dir, "documents")
    store_dir = create_scratch_folder(spark, "tokens")
    stored_df = write_token_store(
        docs, store_dir, resolve_tokenizer_path(BYTE_VOCABULARY), end_id=0
    ).read()
    tokens_df = stored_df.select(F.col("key").alias("doc_id"), "start", "token_ids")
    return map_column(
        tokens_df, "token_ids", compute_checksums, "n_tokens long, ids_crc32 long"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of every 100th embedding using a learned index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(_sample_query_vectors(embeddings), k=10)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner products for every 100th embedding, with components quantised in units of 1/1024."""
    finite_df = read_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    quantised_embedding = F.transform(
        "embedding", lambda value: F.floor(1024 * value.cast("double"))
    )
    quantised_df = finite_df.select("vec_id", quantised_embedding.alias("embedding"))
    return exact_top_k(
        _sample_query_vectors(quantised_df), quantised_df, IntegerInnerProduct(), k=10
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks found in earlier documents, and the number of lines removed."""
    deduplicated = remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").alias("lines_removed")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    round_trip_df = BytePairCodec(resolve_tokenizer_path(WORD_VOCABULARY)).round_trip(
        docs
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
