"""A quality classifier that people can read: a few weighted rules over statistics of the text.

Boosted trees propose conjunctive rules, a lasso logistic regression keeps the useful ones, and these are
compiled into one column expression. Scoring is a single scan with no shuffle.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import lists_to_matrix
from stintwise.llm.frames import unpack_row, pack_row
from stintwise.llm.rule_fitting import (
    Rule,
    base_log_odds,
    evaluate_rule,
    fit_lasso_logistic,
    extract_tree_rules,
)
from stintwise.llm.text_statistics import STATISTICS, text_statistics
from stintwise.operators.joins import join_summary


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds of good quality: the intercept plus the weights of the rules that fire."""

    intercept: float
    weights: dict[Rule, float]

    def compile(self, statistics: Column) -> Column:
        """The probability of label 1, as a built-in expression over the array of `text_statistics`."""
        log_odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            tests = (
                statistics[index] > limit if above else statistics[index] <= limit
                for index, above, limit in rule
            )
            log_odds += F.when(reduce(operator.and_, tests), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def describe(self) -> list[str]:
        """The rules in words, the weightiest first."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{STATISTICS[index]} {'>' if above else '<='} {limit:.4g}"
                for index, above, limit in rule
            )
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Every row with a ``score`` from 0 to 1, which replaces a column of that name.

        Only the text counts, all of it. A null text scores as an empty one, whose statistics are all 0.
        """
        measured = pack_row(
            docs, statistics=text_statistics(docs.sparkSession, text_col)
        )
        return unpack_row(measured, score=self.compile(F.col("statistics")))


def _labelled_sample(
    texts: DataFrame, labels: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most `size` rows, chosen and ordered by hash whatever the partitioning."""
    shuffled = [F.xxhash64(F.lit(seed), "id"), "label"]
    known = (
        labels.filter(F.col("label").isin(0, 1))
        .join(texts.select("id"), "id", "semi")
        .distinct()
    )
    chosen = join_summary(texts, known.orderBy(*shuffled).limit(size), ["id"], "inner")
    measured = chosen.select(
        "id", "label", text_statistics(texts.sparkSession, "text").alias("statistics")
    )
    sample = measured.orderBy(*shuffled, "statistics").limit(size).toArrow()
    return (
        np.asfortranarray(lists_to_matrix(sample["statistics"])),
        sample["label"].to_numpy(),
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 30_000,
    trees: int = 50,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Learn rules from at most `max_labelled` documents that `labels` marks as 0 or 1 by their id.

    Labels that are null, have another value or match no document are ignored, as are null ids and all other
    columns. A repeated label counts once, and a document with both labels counts for each. Unless both
    labels occur there are no rules, and every text gets the smoothed share of label 1: 0.5 without labels.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    values, outcomes = _labelled_sample(texts, marks, max_labelled, seed)
    rules = (
        extract_tree_rules(values, outcomes, trees, depth, seed)
        if 0 < outcomes.sum() < len(outcomes)
        else []
    )
    if not rules:
        return RuleEnsemble(base_log_odds(outcomes), {})
    intercept, weights = fit_lasso_logistic(
        np.array([evaluate_rule(rule, values) for rule in rules]), outcomes, penalty
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )
