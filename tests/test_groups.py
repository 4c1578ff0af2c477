"""Tests that per-group operations match plain Python results, whether or not a group spans multiple partitions."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.operators.groups import (
    LargeGroups,
    SmallGroups,
    apply_per_group,
    quantile_summary,
    split_by_size,
    top_n_per_group,
)
from stintwise.operators.joins import join_summary
from stintwise.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.builders import settings, table
from tests.compare import assert_same_rows

_rng = random.Random(0)
ROWS = [
    (
        _rng.choice(["hot", "hot", "cold", None]),
        row_id,
        _rng.choice([None, 2.0, 2.0, _rng.randrange(30) / 4]),
    )
    for row_id in range(200)
] + [("gaps only", 200, None), ("single", 201, 1.0)]

VALUES_BY_GROUP = defaultdict(list)
for _key, _, _value in ROWS:
    VALUES_BY_GROUP[_key] += [] if _value is None else [_value]


@pytest.fixture
def rows(spark):
    return table(spark, ROWS, "key string, id int, value double")


@pytest.fixture(
    params=[SmallGroups(("key",)), LargeGroups(("key",), slices=7)],
    ids=["small", "large"],
)
def groups(request):
    return request.param


def test_ranks_and_ties(rows, groups):
    def compute_rank_and_ties(key, value):
        return (
            (None, None)
            if value is None
            else (
                1 + sum(other < value for other in VALUES_BY_GROUP[key]),
                VALUES_BY_GROUP[key].count(value),
            )
        )

    expected = [
        (key, row_id, value, *compute_rank_and_ties(key, value))
        for key, row_id, value in ROWS
    ]
    assert_same_rows(
        groups.with_rank(rows, "value", "rank", "ties").collect(), expected
    )


def test_row_numbers_are_consecutive_across_duplicate_rows(rows, groups):
    numbered_df = groups.with_row_number(
        rows.drop("id").dropna(subset="value"), [F.desc("value")], "place"
    )
    expected = [
        (key, value, row_number)
        for key, values in VALUES_BY_GROUP.items()
        for row_number, value in enumerate(sorted(values)[::-1], 1)
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_previous_values(rows, groups):
    last_id_by_key, expected = {}, []
    for key, row_id, _ in ROWS:
        expected.append((row_id, last_id_by_key.get(key)))
        last_id_by_key[key] = row_id
    lagged_df = groups.with_previous(rows, ["id"], before=F.col("id"))
    assert_same_rows(lagged_df.select("id", "before").collect(), expected)


def test_running_totals(rows, groups):
    totals_df = groups.with_running_totals(
        rows, [F.desc("id")], total=F.col("id")
    ).select("id", "total")
    expected = [
        (
            row_id,
            sum(
                other_id
                for other_key, other_id, _ in ROWS
                if other_key == key and other_id >= row_id
            ),
        )
        for key, row_id, _ in ROWS
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_medians_and_means(rows, groups):
    expected = [
        (
            key,
            *(
                (statistics.mean(values), statistics.median(values))
                if values
                else (None, None)
            ),
        )
        for key, values in VALUES_BY_GROUP.items()
    ]
    summary_df = groups.summarise(rows, {"median": F.col("value")}, mean=F.avg("value"))
    with_stats_df = groups.with_medians(
        groups.with_means(rows, mean="value"), median=F.col("value")
    )
    assert_same_rows(summary_df.collect(), expected)
    assert_same_rows(with_stats_df.drop("id", "value").distinct().collect(), expected)
    assert with_stats_df.count() == len(ROWS)


@pytest.mark.parametrize("percent", [0, 50, 99, 100])
def test_quantile_interpolation_matches_numpy(rows, tiny_limits, percent):
    summary_df = quantile_summary(rows, ["key"], F.col("value"), percent).select(
        "key", "quantile", "rows_below", "rows"
    )
    cutoffs = {
        key: float(np.percentile(values, percent))
        for key, values in VALUES_BY_GROUP.items()
        if values
    }
    expected = [
        (
            key,
            cutoff,
            sum(value < cutoff for value in VALUES_BY_GROUP[key]),
            len(VALUES_BY_GROUP[key]),
        )
        for key, cutoff in cutoffs.items()
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_rows_below_excludes_value_equal_to_quantile(spark):
    summary = quantile_summary(
        spark.range(701).withColumn("key", F.lit(1)), ["key"], F.col("id"), 99
    ).first()
    assert (summary.quantile, summary.ceiling, summary.rows_below) == (693, 693, 693)


def test_skewed_group_is_detected_and_split_across_partitions(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") >= 10_000, F.col("id") % 500).alias("key"),
        F.lit(1).alias("lap"),
    )
    with settings(spark, {MAX_GROUP_ROWS: "1000"}):
        small_groups, large_groups = split_by_size(df, ["key"])
        numbered_df = apply_per_group(
            df,
            ["key"],
            lambda subset_df, groups: groups.with_row_number(
                subset_df, ["lap"], "place"
            ),
        )
    assert (small_groups.count(), large_groups.rows) == (20_000, 10_000)
    hot_key_rows = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .where("key IS NULL")
        .toPandas()
    )
    assert sorted(hot_key_rows.place) == list(range(1, 10_001))
    assert hot_key_rows.task.value_counts().max() < 2_500


def test_top_n_applies_partial_limit_before_shuffle(rows, capsys):
    top_n_df = top_n_per_group(rows, ["key"], [F.desc("id")], 2)
    assert top_n_df.count() == 8
    top_n_df.explain()
    assert "Partial" in capsys.readouterr().out


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(1, True), (10_000, False)])
def test_summary_is_broadcast_only_under_size_limit(
    spark, capsys, name_length, is_broadcast
):
    summary_df = spark.range(10).withColumn("name", F.repeat(F.lit("x"), name_length))
    with settings(
        spark,
        {MAX_BROADCAST_BYTES: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = join_summary(spark.range(100), summary_df, ["id"])
        joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.where("name IS NOT NULL").count() == 10
