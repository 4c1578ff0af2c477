"""Extract the visible text, declared language and URL components of raw web pages."""

import html
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches comments, scripts and styles. An unclosed one extends to the end of the page.
_NON_CONTENT_PATTERN = "|".join(
    [
        r"<!--.*?(-->|$)",
        *(rf"<{name}[\s>].*?(</{name}\s*>|$)" for name in ("script", "style")),
    ]
)
# Elements that hold site-wide boilerplate rather than page content.
_BOILERPLATE_ELEMENTS = "nav|footer|aside"
_BOILERPLATE_TAG = re.compile(
    rf"(?ai)<({_BOILERPLATE_ELEMENTS})[\s>]|</({_BOILERPLATE_ELEMENTS})\s*>"
)
# Placeholder for removed content, so that unmatched angle brackets on either side don't combine into a tag.
_SEPARATOR_TAG = "<br>"
# Second-level labels that form a public suffix with a country-code TLD, as in example.co.uk.
_SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "net", "org")


def _strip_boilerplate(page: str) -> str:
    """Remove boilerplate elements that have a matching end tag. Unclosed elements are left in place."""
    open_tags, spans = defaultdict(list), []
    for tag in _BOILERPLATE_TAG.finditer(page):
        start_offsets = open_tags[(tag[1] or tag[2]).lower()]
        if tag[1]:
            start_offsets.append(tag.start())
        elif start_offsets:
            start = start_offsets[-1]
            # An end tag implicitly closes any unclosed elements nested inside its element.
            for stack in open_tags.values():
                while stack and stack[-1] >= start:
                    stack.pop()
            while spans and spans[-1][0] > start:
                spans.pop()
            spans.append((start, tag.end()))
    boundaries = [0, *(offset for span in spans for offset in span), len(page)]
    return _SEPARATOR_TAG.join(
        page[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def extract_visible_text(pages: pa.Array) -> pa.Array:
    """Strip markup and boilerplate from pages. The patterns run in linear time, even on malformed HTML."""
    content_html = pc.replace_substring_regex(
        pages, f"(?is){_NON_CONTENT_PATTERN}", _SEPARATOR_TAG
    )
    main_html = pa.array(map(_strip_boilerplate, content_html.to_pylist()), pa.string())
    escaped_texts = pc.replace_substring_regex(main_html, "(?i)<[a-z/!?][^<>]*>", " ")
    return pa.array(map(html.unescape, escaped_texts.to_pylist()), pa.string())


def declared_language(page: Column) -> Column:
    """Return the lower-case primary subtag from ``<html lang>``, else a content-language ``<meta>``, else null."""
    subtag_pattern = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    patterns = (
        rf"<html\b[^<>]*?[\s:]lang{subtag_pattern}",
        rf"<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{subtag_pattern}",
    )
    return F.lower(
        F.coalesce(
            *(
                F.nullif(F.regexp_extract(page, f"(?i){pattern}", 1), F.lit(""))
                for pattern in patterns
            )
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lower-case hostname without user info, port or trailing dot, or null if there is none."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null for an IP address or single-label hostname."""
    return F.nullif(F.regexp_extract(host, r"\.([^.\d][^.\]]*)$", 1), F.lit(""))


def extract_domain(host: Column) -> Column:
    """Return the registered domain, or the whole host if it has no top-level domain."""
    has_second_level_suffix = host.rlike(
        rf"\.({'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}$"
    )
    registered_domain = F.when(
        has_second_level_suffix, F.substring_index(host, ".", -3)
    ).otherwise(F.substring_index(host, ".", -2))
    return F.when(extract_tld(host).isNull(), host).otherwise(registered_domain)
