"""Column functions for parsing paths, URLs and HTML anchor tags."""

from __future__ import annotations

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from countylens.functions.numbers import column

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_VALUE = rf"(?:{_QUOTED}|[^\s>]*+)"
_ATTRIBUTE = rf"[\s/]*+[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+"
_TAG_REST = rf"(?:[^>=]++|=\s*+(?:{_QUOTED})?+)*+>"

# Also match comments, scripts and other tags so that anchor-like text inside them is skipped.
_MARKUP = "|".join(
    (
        r"(?is)<!--.*?(?:-->|\z)",
        r"<script\b.*?(?:</script|\z)",
        r"<style\b.*?(?:</style|\z)",
        rf"(<a[\s/]{_TAG_REST})",
        rf"<[a-z]{_TAG_REST}",
    )
)

# Space-delimited lookup string in which each HTML5 named entity is followed by its numeric equivalent.
_NAMED_ENTITIES = "".join(
    f"&{name}{''.join(f'&#{ord(char)};' for char in text)} "
    for name, text in html5.items()
    if name.endswith(";")
)


def extract_anchor_tags(html: Column | str) -> Column:
    """Extract the opening anchor tags of an HTML page as an array, in document order."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(_MARKUP), 1), "")


def extract_anchor_attribute(tag: Column | str, name: str) -> Column:
    """Extract the raw, unquoted value of an anchor tag's attribute, or null if it is missing."""
    pattern = rf"(?is)\A<a(?:{_ATTRIBUTE})*?[\s/]*+{re.escape(name)}\s*+=\s*+({_VALUE})"
    value = F.get(F.regexp_extract_all(tag, F.lit(pattern), 1), 0)
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def decode_entities(text: Column | str) -> Column:
    """Decode HTML5 entities, converting named ones to numeric form so Spark's bundled Commons Text can decode them."""

    def to_numeric_entity(token: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.lit(f" {_NAMED_ENTITIES}"), token, F.lit(-1)
        )
        replacement = F.get(
            F.regexp_extract_all(F.substring_index(suffix, " ", 1), F.lit(".+"), 0), 0
        )
        return F.coalesce(F.when(token.rlike(r"\A&\w+;\z"), replacement), token)

    text = column(text)
    tokens = F.split(text, "(?=&)|(?<=;)")
    numeric = F.when(
        text.rlike(r"&(?!amp;)\w+;"),
        F.array_join(F.transform(tokens, to_numeric_entity), ""),
    ).otherwise(text)
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        numeric,
    )
    return F.coalesce(F.when(text.contains("&"), decoded), text)


def build_download_url(
    page_url: Column | str, href: Column | str, filename: Column | str
) -> Column:
    """Build the download URL of a listed file. A relative ``href`` is resolved against the site root."""
    href = column(href)
    origin = F.regexp_extract(page_url, r"\A[^:/?#]+://[^/?#]*", 0)
    resolved_url = F.concat(origin, F.lit("/"), F.ltrim(href, F.lit("/")))
    base_url = F.when(href.rlike(r"\Ahttps?://"), href).otherwise(resolved_url)
    return F.concat(base_url, F.lit("/download/"), filename)


def path_basename(path: Column | str, pattern: str | None = None) -> Column:
    """Return the last segment of a path or URL, or null if ``pattern`` is given and not found in that segment."""
    name = F.substring_index(path, "/", -1)
    return name if pattern is None else F.when(name.rlike(pattern), name)
