"""Tests for language identification: text wins when there is enough of it, with other signals as fallbacks."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from stintwise.llm.language_id import identify_languages
from stintwise.llm.text_likelihood import train_text_model
from stintwise.llm.web_pages import (
    declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
SYLLABLES = {
    "de": "sch ung keit ach pf ü",
    "en": "th ing wh ed ly ea",
    "fr": "eau ment oi è aux é",
}


def generate_page(language=None, declared=None, seed=0):
    """Generate an HTML page of synthetic text, or only digits if no language is given."""
    lang_attribute = f' lang="{declared}"' if declared else ""
    return f"<html{lang_attribute}><p>{generate_sentence(seed, 30, SYLLABLES[language]) if language else '12 34'}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_sentence(seed, 200, syllables), lang.upper())
        for lang, syllables in SYLLABLES.items()
        for seed in range(9)
    ]
    return train_text_model(
        table(
            spark,
            [*rows, (None, "en"), ("unlabelled", None)],
            "text string, lang string",
        )
    )


@pytest.fixture(scope="module")
def findings(spark, model):
    crawl = [
        (
            f"https://site{n}.example{n}.com/",
            generate_page("en", "en" if n % 2 else None, n),
        )
        for n in range(60)
    ]
    crawl += [
        (f"https://www.kiosk.org/{n}", generate_page("fr", "fr" if n % 2 else None, n))
        for n in range(300)
    ]
    crawl += [
        (f"https://berlin.kiosk.org/{n}", generate_page("de", None, n))
        for n in range(20)
    ]
    cases = {
        "text against declaration": (
            "https://www.kiosk.org/x",
            generate_page("de", "fr"),
        ),
        "declaration": ("https://new.info/", generate_page(None, "de-AT")),
        "host": ("https://berlin.kiosk.org/x", generate_page()),
        "domain": ("https://unseen.kiosk.org/", generate_page()),
        "learnt suffix": ("https://unseen.com/", generate_page()),
        "country suffix": ("https://unseen.de/", None),
        "nothing": (None, None),
    }
    rows = [(page_id, *row) for page_id, row in enumerate([*cases.values(), *crawl])]
    return dict(
        zip(
            cases,
            identify_languages(table(spark, rows, PAGE_SCHEMA), model)
            .orderBy("page_id")
            .collect(),
        )
    )


@pytest.mark.parametrize(
    ("case", "language"),
    [
        ("text against declaration", "de"),
        ("declaration", "de"),
        ("host", "de"),
        ("domain", "fr"),
        ("learnt suffix", "en"),
        ("country suffix", "de"),
        ("nothing", "fr"),
    ],
)
def test_predicts_language_from_available_signals(findings, case, language):
    prediction = findings[case]
    assert prediction.language == language
    assert sum(prediction.probabilities.values()) == approx(1)
    assert prediction.confidence == prediction.probabilities[language]


def test_posterior_without_text_signal_matches_manual_calculation(spark, model):
    rows = [
        (0, "http://a.org", generate_page()),
        *((n, "http://a.org", generate_page("de", seed=n)) for n in (1, 2, 3)),
    ]
    prediction = (
        identify_languages(table(spark, rows, PAGE_SCHEMA), model, strength=3)
        .orderBy("page_id")
        .first()
    )
    # The global prior for de is 4/6. Weighting it as three pages and adding the host's three German pages gives 5/6.
    assert prediction.probabilities == approx({"de": 5 / 6, "en": 1 / 12, "fr": 1 / 12})
    assert prediction.text_language is None


def test_returns_one_row_per_edge_case_page(spark, model):
    # Synthetic malformed HTML.
    malformed_html = ["<script " * 20_000, "<" * 50_000, "<!-- open", "<html " * 5_000]
    rows = [
        (None, text and text[:30], text) for text in [*EDGE_CASE_TEXTS, *malformed_html]
    ] + [(7, "x.org", generate_page("fr"))] * 2
    predictions = identify_languages(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)), model
    ).collect()
    assert len(predictions) == len(rows)
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions)
    assert [row.language for row in predictions if row.page_id] == ["fr", "fr"]


def test_language_is_undetermined_without_training_data(spark):
    untrained_model = train_text_model(table(spark, [], "text string, lang string"))
    assert (
        identify_languages(
            table(spark, [(1, "a.de", generate_page("de", "de"))], PAGE_SCHEMA),
            untrained_model,
        )
        .first()
        .language
        == "und"
    )


def test_extracts_host_domain_and_tld_from_url(spark):
    expected = {
        "HTTPS://me:pw@News.Example.co.uk.:8080/a@b?c": (
            "news.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "www.example.org/path": ("www.example.org", "example.org", "org"),
        "http://10.0.0.1/": ("10.0.0.1", "10.0.0.1", None),
        "http://[::1]:80/": ("[::1]", "[::1]", None),
        "/relative": (None, None, None),
    }
    host = extract_host(F.col("url"))
    parsed_df = table(spark, zip(expected), "url string").select(
        "url", host, extract_domain(host), extract_tld(host)
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_reads_declared_language_from_html_or_meta_tag(spark):
    expected = {
        "<HTML dir=ltr LANG='pt-BR'>": "pt",
        '<html xml:lang="de">': "de",
        '<html><meta content="fr" http-equiv="Content-Language">': "fr",
        '<html data-lang="es"><p lang="it">': None,
        '<html lang="english">': None,
    }
    declared_df = table(spark, zip(expected), "html string").select(
        "html", declared_language(F.col("html"))
    )
    assert dict(declared_df.collect()) == expected


@pytest.mark.parametrize("name", ["nav", "aside", "footer"])
def test_unclosed_boilerplate_tag_does_not_drop_text(name):
    # Synthetic, intentionally malformed HTML.
    cases = {
        f"<div><{name}>menu</div><p>article": ["menu", "article"],
        f"<div><{name}>menu</div><p>article<{name} id=x>links</{name.upper()} >end": [
            "menu",
            "article",
            "end",
        ],
        f"<{name}>outer<{name}>inner</{name}>outer</{name}>article<script>code": [
            "article"
        ],
        f"<{name}>" * 100_000 + "article<!-- remark": ["article"],
    }
    assert [
        text.split() for text in extract_visible_text(pa.array(list(cases))).to_pylist()
    ] == list(cases.values())


def test_extracts_only_visible_text():
    markup = '<style>p{}</style><SCRIPT>x="</p>"</SCRIPT><nav>menu</nav><!-- ad --><p>caf&eacute; 1 < 2</p>'
    assert extract_visible_text(pa.array([markup]))[0].as_py().split() == [
        "café",
        "1",
        "<",
        "2",
    ]


def test_plain_text_mode_skips_html_parsing_and_falls_back_to_source(spark):
    aa_text = generate_sentence(1, 200, "ba be bi")
    bb_text = generate_sentence(2, 200, "ku ko ky")
    model = train_text_model(
        table(spark, [(aa_text, "aa"), (bb_text, "bb")], "text string, lang string")
    )
    rows = [
        (0, "one", aa_text),
        (1, "two", f'<html lang="aa"><!-- {bb_text}'),
        (2, "two", None),
        (3, None, aa_text),
    ]
    docs = table(
        spark, [*rows, (4, "two", bb_text)], "doc_id long, source string, text string"
    )
    predictions = identify_languages(
        docs, model, markup=False, id_col="doc_id", url_col="source", html_col="text"
    )
    assert [
        (row.language, row.declared_language)
        for row in predictions.orderBy("doc_id").collect()
    ] == [(language, None) for language in ("aa", "bb", "bb", "aa", "bb")]
