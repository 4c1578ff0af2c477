"""Key prefilters split their input without dropping rows or producing false negatives."""

import pytest

from stintwise.operators.sieve import sieve_matches, sieve_repeats
from stintwise.session import MAX_BROADCAST_BYTES
from tests.builders import settings, table
from tests.compare import assert_same_rows

SHARED_ROWS = [(1, "a"), (None, "a"), (2, None)]
DUPLICATE_ROWS = [(3, "b"), (3, "b"), (None, None), (None, None)]
UNIQUE_ROWS = [(number, "c") for number in range(300)]


@pytest.mark.parametrize("limit", ["32", "1000000"])
@pytest.mark.parametrize(
    ("sieve", "wanted"),
    [(sieve_matches, SHARED_ROWS), (sieve_repeats, SHARED_ROWS + DUPLICATE_ROWS)],
)
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, sieve, wanted, limit
):
    df = table(
        spark, SHARED_ROWS + DUPLICATE_ROWS + UNIQUE_ROWS, "number int, name string"
    )
    other_df = table(spark, [*SHARED_ROWS, (2**40, "d")], "number long, name string")
    with settings(spark, {MAX_BROADCAST_BYTES: limit}):
        candidates, non_candidates = (
            split_df.collect() for split_df in sieve(df, other_df, ["number", "name"])
        )
    assert_same_rows(
        candidates + non_candidates, SHARED_ROWS + DUPLICATE_ROWS + UNIQUE_ROWS
    )
    assert not set(wanted) & set(non_candidates)
    assert len(candidates) < 30
