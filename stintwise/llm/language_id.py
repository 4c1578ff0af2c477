"""Identify the language of web pages by applying Bayes' rule to three kinds of evidence::

    P(language | page)  ∝  P(text | language) · P(declaration | language) · P(language | URL)

The text model is pretrained. The other two factors are estimated from the crawl itself, by summing text-only
predictions as soft votes. A declaration that templates add regardless of language therefore gets little weight.
The URL prior uses hierarchical smoothing: all pages, TLD, domain, host. Each level takes its parent as the prior
and adds the pages outside its child level, so no page is counted twice or contributes to its own update.

Pages are read once. Only a few numbers per page are shuffled, and large hosts and domains are salted.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.batches import (
    map_column,
    matrix_to_lists,
    broadcast_model,
    sanitise_text,
)
from stintwise.llm.frames import skew_aware_join
from stintwise.llm.text_likelihood import TextModel
from stintwise.llm.web_pages import (
    declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from stintwise.operators.joins import join_summary, join_parameters
from stintwise.workspace import collect_small, stage

# Country-code TLDs, grouped by the language that most of their sites use.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# Assumed accuracy of a country-code TLD and of a language declaration, before updating on the crawl.
_SUFFIX_CONFIDENCE = 0.7
_DECLARATION_CONFIDENCE = 0.9


def _text_evidence(pages: DataFrame, model: TextModel, markup: bool) -> DataFrame:
    """Replace ``html`` with ``log_likelihoods`` and ``votes``. Votes sum to 1, or to 0 if the text has no letters."""
    model_bc = broadcast_model(pages.sparkSession, model)

    def score_batch(contents: pa.Array) -> list[pa.Array]:
        log_probs = model_bc.value.log_likelihoods(
            extract_visible_text(contents) if markup else contents
        )
        shifted = log_probs - log_probs.max(axis=1, keepdims=True)
        votes = (
            np.exp(shifted)
            / np.exp(shifted).sum(axis=1, keepdims=True)
            * log_probs.any(axis=1, keepdims=True)
        )
        return [matrix_to_lists(shifted), matrix_to_lists(votes)]

    return map_column(
        pages, "html", score_batch, "log_likelihoods array<double>, votes array<double>"
    )


def _normalise(values: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.transform(values, lambda value: value / total)

    return F.aggregate(
        values, F.lit(0.0), lambda total, value: total + value, divide_by_total
    )


def _sum_votes(
    df: DataFrame, keys: list[str], votes_col: str, output_col: str, n_languages: int
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.array(*(F.sum(F.col(votes_col)[i]) for i in range(n_languages))).alias(
            output_col
        )
    )


def _update_prior(
    prior: Column, level: str, child_votes_col: str, strength: float
) -> Column:
    """Update a prior weighted as `strength` pages with a level's votes minus its child's. A null level is a no-op."""
    other_votes = F.zip_with(
        f"{level}_votes",
        child_votes_col,
        lambda total, own: F.greatest(total - own, F.lit(0.0)),
    )
    posterior = _normalise(
        F.zip_with(prior, other_votes, lambda prob, votes: strength * prob + votes)
    )
    return F.when(F.isnull(level), prior).otherwise(posterior)


def _host_priors(
    evidence: DataFrame, languages: list[str], global_prior: np.ndarray, strength: float
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and the ``prior`` derived from its parent levels."""
    levels = ["suffix", "domain", "host"]
    n_languages = len(languages)
    hosts = stage(_sum_votes(evidence, levels, "votes", "host_votes", n_languages))
    domains = _sum_votes(hosts, levels[:2], "host_votes", "domain_votes", n_languages)
    suffixes = _sum_votes(hosts, levels[:1], "host_votes", "suffix_votes", n_languages)

    country_priors = [
        (
            suffix,
            (
                _SUFFIX_CONFIDENCE * one_hot + (1 - _SUFFIX_CONFIDENCE) * global_prior
            ).tolist(),
        )
        for language, one_hot in zip(languages, np.eye(n_languages))
        for suffix in COUNTRY_SUFFIXES.get(language, ())
    ]
    schema = StructType.fromDDL("suffix string, prior array<double>")
    domains = join_summary(
        domains,
        join_parameters(suffixes, country_priors, schema, ["suffix"], "left"),
        ["suffix"],
    )
    domain_prior = _update_prior(
        F.coalesce("prior", F.lit(global_prior.tolist())),
        "suffix",
        "domain_votes",
        strength,
    )
    hosts = skew_aware_join(
        hosts,
        domains.select("domain", "domain_votes", domain_prior.alias("prior")),
        "domain",
        "host",
    )
    return hosts.select(
        "host",
        "host_votes",
        _update_prior(F.col("prior"), "domain", "host_votes", strength).alias("prior"),
    )


def _declaration_likelihoods(votes: np.ndarray, strength: float) -> np.ndarray:
    """Estimate P(declaration | language) from `votes`, which has one row of totals per declared language."""
    counts = votes + strength * (
        _DECLARATION_CONFIDENCE * np.eye(len(votes))
        + (1 - _DECLARATION_CONFIDENCE) / len(votes)
    )
    return counts / counts.sum(axis=0)


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    *,
    strength: float = 5.0,
    markup: bool = True,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, most probable ``language``, ``confidence``, and the ``probabilities`` of all languages.

    The evidence is returned as ``text_language``, ``declared_language``, ``host`` and ``suffix``. `strength` is
    each prior's pseudo-count, weighed against the pages observed at the next level. If `markup` is false,
    `html_col` is read as plain text with no language declaration.

    Missing evidence is null and ignored: a page that is null or has no letters is classified from the remaining
    evidence, and pages without a URL are not grouped into a host. With no evidence, the result is the crawl's most
    common language. Ties are broken alphabetically. Duplicate rows are each counted and classified; ids are only
    passed through, so they may be null. Other columns are ignored, and empty input gives an empty result.
    """
    languages = model.languages
    labels = F.lit(model.languages)
    host = F.col("host")
    prepared = pages.select(
        id_col, extract_host(F.col(url_col)), sanitise_text(html_col)
    ).toDF("id", "host", "html")
    declared = (
        declared_language(F.col("html")) if markup else F.lit(None).cast("string")
    )
    metadata_cols = {
        "domain": extract_domain(host),
        "suffix": extract_tld(host),
        "declared": declared,
    }
    evidence = stage(_text_evidence(prepared.withColumns(metadata_cols), model, markup))
    evidence = evidence.withColumn(
        "claim", F.when(F.col("declared").isin(languages), F.col("declared"))
    )

    votes_by_declaration = dict(
        collect_small(_sum_votes(evidence, ["claim"], "votes", "votes", len(languages)))
    )
    votes = np.array(
        [
            votes_by_declaration.get(language, [0.0] * len(languages))
            for language in [*languages, None]
        ]
    )
    global_prior = (votes.sum(axis=0) + 1) / (votes.sum() + len(languages))
    likelihoods = [
        *zip(languages, _declaration_likelihoods(votes[:-1], strength)),
        (None, [1.0] * len(languages)),
    ]
    schema = StructType.fromDDL("claim string, claim_likelihoods array<double>")

    with_priors = skew_aware_join(
        evidence,
        _host_priors(evidence, languages, global_prior, strength),
        "host",
        "id",
    )
    factors = (
        F.transform("log_likelihoods", F.exp),
        F.col("claim_likelihoods"),
        _update_prior(F.col("prior"), "host", "votes", strength),
    )
    joint = reduce(
        lambda left, right: F.zip_with(left, right, lambda a, b: a * b), factors
    )
    scored = join_parameters(with_priors, likelihoods, schema, ["claim"]).withColumn(
        "joint", joint
    )
    scored = scored.withColumn("posterior", _normalise(F.col("joint")))

    def get_top_language(scores_col: str) -> Column:
        return labels[F.array_position(scores_col, F.array_max(scores_col)) - 1]

    return scored.select(
        F.col("id").alias(id_col),
        get_top_language("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
        F.map_from_arrays(labels, "posterior").alias("probabilities"),
        F.when(F.array_max("votes") > 0, get_top_language("votes")).alias(
            "text_language"
        ),
        F.col("declared").alias("declared_language"),
        "host",
        "suffix",
    )
