"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where `docs` is the output of the previous stage and `sf_dir`
is the data directory. Each stage's output is checkpointed to Parquet, so a failure recomputes at most one
stage. All stages except the last return the columns of the ``documents`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm import queries
from stintwise.llm.bpe import BytePairCodec
from stintwise.llm.line_dedup import remove_duplicate_lines
from stintwise.llm.mixing import balance_sources, explode_copies, word_count
from stintwise.llm.simhash import drop_near_duplicates
from stintwise.llm.word_cache import resolve_tokenizer_path
from stintwise.workspace import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule ensemble. Null text is scored as empty; without labels, all rows are kept."""
    scored = queries.quality_model(docs, sf_dir).score(docs.select(DOCUMENT_COLUMNS))
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and recompute ``n_chars`` for modified text.

    Documents left blank by deduplication are dropped. Unchanged documents are kept, even if null or blank.
    """
    deduplicated = remove_duplicate_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), **queries.SIMHASH_SETTINGS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance sources by sampling each document up to twice, preserving its id.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    balanced = balance_sources(
        docs.select(DOCUMENT_COLUMNS), word_count(F.col("text")), **queries.MIX_SETTINGS
    )
    return explode_copies(balanced).select(DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and SHA-256 of the decoded text. Null text yields no tokens."""
    codec = BytePairCodec(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    encoded = codec.round_trip(docs.select("doc_id", "lang", "source", "text"))
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
