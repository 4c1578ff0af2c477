"""Tests for patience diff and duplicate block removal, checked against manual alignments."""

import random
from itertools import chain, combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from stintwise.llm.line_dedup import remove_duplicate_lines
from stintwise.llm.patience import align, common_blocks, duplicate_blocks
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    generate_sentence,
    create_docs_from_rows,
    create_docs_from_texts,
    with_conflicting_columns,
)


def text(pattern):
    """Build text with one line per pattern character: long for a letter, short for a digit, blank for a space."""
    return "\n".join(
        (
            generate_sentence(ord(char), 12)
            if char.isalpha()
            else f"item {char}" * char.isdigit()
        )
        for char in pattern
    )


def run_line_dedup(spark, patterns, **options):
    result = remove_duplicate_lines(
        create_docs_from_texts(spark, map(text, patterns)), **options
    )
    return [row.text for row in result.orderBy("doc_id").collect()]


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignment_matches_equal_items_in_order_and_is_maximal(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *matches, (len(left), len(right))]
    ):
        assert i < next_i and j < next_j
        assert not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])


def test_alignment_prefers_unique_anchors_over_longer_match():
    assert list(common_blocks("xxxUy", "zUxxx")) == [range(1, 2)]
    assert list(common_blocks("abcXdef", "YabcdefZ")) == [range(1, 4), range(4, 7)]


@given(st.text("abcde", max_size=25), st.text("abcdef", max_size=25))
def test_duplicate_blocks_occur_in_original_and_cover_each_shared_item_once(
    left, right
):
    blocks = duplicate_blocks(left, right)
    assert all(right[block.start : block.stop] in left for block in blocks)
    assert sorted(chain(*blocks)) == [
        index for index, item in enumerate(right) if item in left
    ]


def test_duplicate_blocks_handles_moved_block_and_long_reversed_input():
    assert duplicate_blocks("x.xUx.abc", "abcxUx") == [range(3), range(3, 6)]
    assert len(duplicate_blocks(range(100_000), range(100_000)[::-1])) == 100_000


def test_keeps_lines_only_in_first_document_regardless_of_line_order(spark):
    rng, seen, expected = random.Random(7), set(), []
    documents = [
        [generate_sentence(rng.randrange(150), 12) for _ in range(rng.randrange(1, 12))]
        for _ in range(200)
    ]
    for lines in documents:
        expected.append("\n".join(line for line in lines if line not in seen))
        seen.update(lines)
    result = remove_duplicate_lines(
        create_docs_from_texts(spark, map("\n".join, documents)), rare_holders=5
    )
    assert [row.text for row in result.orderBy("doc_id").collect()] == expected


def test_removes_duplicate_blocks_from_later_document(spark):
    cases = {
        "abcd": "abcd",
        "ebcf": "ef",
        "gh1i": "gh1i",
        "jab kghl": "j kl",
        "mc  dn": "mn",
        "o1pi": "o1p",
        "q2345r": "q2345r",
        "s2345t": "st",
        "uu": "uu",
        "AB": "AB",
        "BA": "",
        "CAvAw": "Cvw",
        "rx2345q": "x",
    }
    assert run_line_dedup(spark, [*cases, "abcd"]) == [*map(text, cases.values()), ""]


def test_rare_line_also_matches_previous_document_containing_it(spark):
    patterns = ["12x", "34y", "a1234b", "c1234d"]
    assert run_line_dedup(spark, patterns)[2:] == [text("a1234b"), text("cd")]


def test_removes_block_of_short_lines_regardless_of_document_frequency(spark):
    unique_lines = [generate_sentence(1_000 + i) for i in range(60)]
    texts = [
        text("12x"),
        text("34y"),
        *(f"{line}\n{text('1234')}" for line in unique_lines),
    ]
    result = (
        remove_duplicate_lines(create_docs_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == texts[:3] + unique_lines[1:]


def test_removes_exactly_the_blocks_seen_in_earlier_documents(spark):
    rng, seen, expected = random.Random(3), set(), []
    patterns = [
        "12x34y1234",
        "1234",
        *("".join(rng.choices("1234ab", k=rng.randrange(12))) for _ in range(200)),
    ]
    for pattern in patterns:
        spans = [
            (a, b)
            for a, b in combinations(range(len(pattern) + 1), 2)
            if pattern[a:b] in seen
        ]
        removed_indices = {
            n
            for a, b in spans
            if len(text(pattern[a:b]).replace("\n", "")) >= 20
            for n in range(a, b)
        }
        expected.append(
            text(char for n, char in enumerate(pattern) if n not in removed_indices)
        )
        seen.update(pattern[a:b] for a, b in combinations(range(len(pattern) + 1), 2))
    assert run_line_dedup(spark, patterns) == expected


def test_keeps_only_first_occurrence_of_high_frequency_lines_and_texts(spark):
    unique_lines = [generate_sentence(1_000 + i) for i in range(900)]
    texts = [
        [text("ab"), f"{line}\n{text('z')}", line][i % 3]
        for i, line in enumerate(unique_lines)
    ]
    result = (
        remove_duplicate_lines(create_docs_from_texts(spark, texts).repartition(5))
        .orderBy("doc_id")
        .collect()
    )
    deduplicated_texts = [line if i % 3 else "" for i, line in enumerate(unique_lines)]
    assert [row.text for row in result] == texts[:2] + deduplicated_texts[2:]


def test_handles_edge_case_rows(spark):
    line = text("a")
    long_text = "\n".join(f"line number {i} of a very long text" for i in range(30_000))
    expected = [
        *[
            (None, line, []),
            (1, None, []),
            (2, "", []),
            (3, " \n ", []),
            (4, "kept\r", [0]),
        ],
        *[
            (5, text("b"), []),
            (5, text("b"), []),
            (6, long_text, []),
            (7, "new", list(range(1, 30_001))),
        ],
    ]
    original_texts = {4: f"  {line}\r\nkept\r", 7: f"new\n{long_text}"}
    docs = with_conflicting_columns(
        create_docs_from_rows(
            spark,
            [
                (doc_id, original_texts.get(doc_id, expected_text))
                for doc_id, expected_text, _ in expected
            ],
        )
    )
    result = remove_duplicate_lines(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines").collect(), expected
    )
