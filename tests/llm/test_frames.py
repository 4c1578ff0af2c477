"""Tests that the skew-aware join returns the same rows as a regular join."""

from stintwise.llm.frames import skew_aware_join
from tests.builders import table
from tests.compare import assert_same_rows


def test_joins_hot_and_null_keys_without_duplicating_rows(spark):
    keys = [["hot", None, f"key{row_id}"][row_id % 3] for row_id in range(3_000)]
    names = {"hot": "H", None: "N", "key2": "K", "unused": "U"}
    skewed_rows = table(spark, enumerate(keys), "id long, key string")
    lookup = table(spark, names.items(), "key string, name string")
    expected = [(row_id, key, names.get(key)) for row_id, key in enumerate(keys)]
    assert_same_rows(
        skew_aware_join(skewed_rows, lookup, "key", "id", "left").collect(), expected
    )
