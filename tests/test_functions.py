"""Tests for column expressions against hand-computed values and Python reference implementations."""

import csv
import io
import random
import statistics
import zoneinfo
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintwise.functions import numeric, racing, text
from tests.builders import settings, table

DURATIONS = {
    "0 days 00:01:32.608000": 92.608,
    "0 days 00:01:33": 93.0,
    "00:01:27.4": 87.4,
    "0 day 23:59:59.999999": 86399.999999,
    "1 day 00:00:00": 86400.0,
    "010 days 00:00:01": 864001.0,
    "999 days 00:00:00.000001": 86313600.000001,
    "00:00:00": 0.0,
}
# Synthetic test inputs, each deliberately malformed.
INVALID_DURATIONS = [
    None,
    "",
    "NaT",
    "0 days 00:01",
    "0 days 00:01:32.",
    "0 days 00:01:32.1234567",
    "0 days 00:01:60.000000",
    "24:00:00",
    "0:01:30",
    "-1 days +23:59:59",
    "1000 days 00:00:00",
    " 00:01:30",
    "00:01:30\n",
    "00:01:30Z",
    "００:01:30",
]


def evaluate_column_function(spark, function, inputs, data_type="string"):
    result_df = table(
        spark, [(value,) for value in inputs], f"value {data_type}"
    ).select(function(F.col("value")))
    return [result for (result,) in result_df.collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns", "Pacific/Kiritimati"])
def test_duration_parsing_is_independent_of_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_column_function(
            spark, text.duration_seconds, DURATIONS
        ) == list(DURATIONS.values())


def test_no_time_zone_changes_utc_offset_around_reference_date():
    reference_date = datetime.fromisoformat(text.REFERENCE_DATE)
    for zone in map(zoneinfo.ZoneInfo, zoneinfo.available_timezones()):
        assert zone.utcoffset(reference_date - timedelta(days=1)) == zone.utcoffset(
            reference_date + timedelta(days=2)
        )


def test_invalid_durations_parse_to_null(spark):
    assert set(
        evaluate_column_function(spark, text.duration_seconds, INVALID_DURATIONS)
    ) == {None}


def test_whole_number_parsing(spark):
    assert evaluate_column_function(
        spark, text.whole_number, ["7", "7.0", "007", "999999999.0"]
    ) == [7, 7, 7, 999999999]
    invalid_inputs = [
        "7.5",
        "7.",
        "7.00",
        "-1.0",
        "+1",
        "P3",
        "",
        " 7",
        "7\n",
        "1234567890",
        "٣",
        None,
    ]
    assert set(evaluate_column_function(spark, text.whole_number, invalid_inputs)) == {
        None
    }


def test_boolean_flag_parsing(spark):
    assert evaluate_column_function(spark, text.flag, ["true", "TRUE", "False"]) == [
        True,
        True,
        False,
    ]
    assert set(
        evaluate_column_function(
            spark, text.flag, ["yes", "1", "t", " true", "falſe", "", None]
        )
    ) == {None}


def test_name_normalization_only_lowercases_ascii_and_trims_spaces(spark):
    assert evaluate_column_function(
        spark, text.loose_name, ["  ZÉPHORIA GP ", "\tA"]
    ) == ["zÉphoria gp", "\ta"]


@hypothesis_settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text(alphabet='a ,"é𝒵\\'), min_size=2), min_size=1, max_size=30
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate_column_function(spark, text.csv_fields, buffer.getvalue().splitlines())
        == rows
    )


def test_malformed_csv_quoting_returns_null_even_for_long_lines(spark):
    malformed_lines = [
        'a"b',
        '"a',
        '"a"b',
        '"a" ,b',
        ' "a"',
        '"a""',
        '"x""y",z,' * 50_000 + '"',
    ]
    assert set(evaluate_column_function(spark, text.csv_fields, malformed_lines)) == {
        None
    }


def test_round_half_even_matches_numpy_at_midpoints(spark):
    midpoints = [(number + 0.5) / 1e6 for number in range(-500, 500)]
    rounded = evaluate_column_function(
        spark, lambda value: numeric.round_half_even(value, 6), midpoints, "double"
    )
    assert rounded == np.round(midpoints, 6).tolist()
    assert "-0.0" not in map(repr, rounded)


def test_stable_mean_is_independent_of_row_order(spark):
    rng = random.Random(0)
    paces = [1 + rng.random() / 10 for _ in range(500)]
    rows = [
        (permutation, pace)
        for permutation in range(20)
        for pace in rng.sample(paces, len(paces))
    ]
    means_df = (
        table(spark, rows, "order int, pace double")
        .groupBy("order")
        .agg(numeric.stable_mean(F.col("pace")))
    )
    (mean,) = {mean for _, mean in means_df.collect()}
    assert mean == pytest.approx(statistics.fmean(paces), abs=1e-15)


@pytest.mark.parametrize(
    "subgroups",
    [[[1.0], [2.0, 4.0], [9.0, 9.5, 3.0]], [[1e8 + 0.1] * 3, [1e8 + 0.1] * 7]],
)
def test_pooled_std_matches_std_of_all_rows(spark, subgroups):
    rows = [
        (
            len(group),
            group[0] if len(set(group)) == 1 else np.mean(group),
            len(group) * statistics.pvariance(group),
        )
        for group in subgroups
    ]
    summary_df = table(spark, rows, "n long, mean double, squares double")
    (pooled_std,) = summary_df.agg(
        numeric.pooled_std(*map(F.col, summary_df.columns))
    ).first()
    assert pooled_std == pytest.approx(
        statistics.stdev(value for group in subgroups for value in group), abs=1e-9
    )


def test_coerce_numeric(spark):
    assert evaluate_column_function(
        spark, numeric.coerce_numeric, ["1.5", "NaN", "junk", None]
    ) == [1.5, None, None, None]


def test_label_of_smallest_skips_nulls_and_returns_first_on_ties(spark):
    rows = [(1, 1, 1), (None, 1, 1), (2, None, 1), (None, None, None)]
    label = numeric.label_of_smallest({name: F.col(name) for name in "abc"})
    labelled_df = table(spark, rows, "a int, b int, c int").select(label)
    assert [result for (result,) in labelled_df.collect()] == ["a", "b", "c", None]


def test_track_state_returns_most_severe_status(spark):
    expected_states = {
        "1": "clear",
        "21": "yellow",
        "267": "virtual_safety_car",
        "64": "safety_car",
        "45": "red",
        "11": "unknown",
        None: "unknown",
    }
    assert evaluate_column_function(spark, racing.track_state, expected_states) == list(
        expected_states.values()
    )
