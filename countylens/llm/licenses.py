"""Detect license notices and SPDX identifier tags in text using a single Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from countylens.frames import arrow_schema
from countylens.llm.batches import slice_text_batches
from countylens.llm.documents import doc_id, sanitize_text
from countylens.llm.license_expressions import RESTRICTION_SCORES, evaluate

# The four most common license names, mapped to their families.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Additional license names, plus phrases from the license texts themselves.
NOTICES = COMMON_NOTICES | {
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "apache software license": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_SPDX_TAG = "spdx license identifier"
_WORD = re.compile(rb"[^ ]+")
_EXPRESSION = re.compile(
    rb"[ \t]*:?((?:(?!spdx.license.identifier)[a-z0-9.+:() \t-])*+)", re.IGNORECASE
)
# Lowercases ASCII letters and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, findings ARRAY<STRUCT<"
    "kind: STRING, wording: STRING, word: BIGINT, families: ARRAY<STRING>, restriction: DOUBLE>>"
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``findings``, sorted ``families`` and ``restriction`` for each row.

    Words are sequences of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case. A ``notice``
    is reported wherever a phrase's words appear consecutively, including overlapping matches. After a ``tag``
    (``SPDX-License-Identifier:``), the rest of the line is evaluated as a license expression, and notices inside it
    inherit its restriction score. Each finding includes the index of its first ``word``. The row's ``restriction``
    is the maximum score across its findings, from 0 (no findings) to 1.

    Null text is treated as empty. Each input row produces one output row, even if its ID is null or duplicated.
    Other columns are ignored. No shuffle is required.
    """
    schema, notices = arrow_schema(_SCAN_SCHEMA), dict(notices)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_automaton(notices)
        for batch in slice_text_batches(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            word_counts, findings = zip(
                *(_scan_text(automaton, text) for text in texts)
            )
            yield pa.record_batch(
                [batch["doc_id"], word_counts, findings], schema=schema
            )

    return (
        docs.select(doc_id(), sanitize_text())
        .mapInArrow(scan_batches, _SCAN_SCHEMA)
        .selectExpr(
            "*",
            "sort_array(array_distinct(flatten(findings.families))) AS families",
            "coalesce(array_max(findings.restriction), 0D) AS restriction",
        )
    )


def _join_words(words: list[bytes]) -> str:
    """Join words with single spaces and pad both ends, decoding as Latin-1 so each byte is one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, family in {**notices, _SPDX_TAG: None}.items():
        words = phrase.encode().translate(_NORMALIZE_TABLE).split()
        automaton.add_word(_join_words(words), (phrase, len(words), family))
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list[tuple]]:
    normalized = text.translate(_NORMALIZE_TABLE)
    words = normalized.split()
    search_text, findings = _join_words(words), []
    prev_end, words_seen = 0, 0
    # Offsets into the original text are only needed for SPDX tags, so resolve them lazily up to the last tag.
    word_matches = _WORD.finditer(normalized)
    words_consumed = 0
    tag_terms, tag_end_word = None, 0
    for end, (phrase, phrase_length, family) in automaton.iter(search_text):
        words_seen += search_text.count(" ", prev_end, end)
        prev_end = end
        if family is None:
            last_word = next(
                islice(word_matches, words_seen - words_consumed - 1, None)
            )
            words_consumed = words_seen
            expression = (
                _EXPRESSION.match(text, last_word.end())[1].decode().strip(" \t.-")
            )
            tag_terms = evaluate(expression)
            tag_end_word = words_seen + len(
                expression.encode().translate(_NORMALIZE_TABLE).split()
            )
            findings.append(
                (
                    "tag",
                    expression,
                    words_seen - phrase_length,
                    sorted(tag_terms.families),
                    tag_terms.restriction,
                )
            )
        else:
            family_score = RESTRICTION_SCORES.get(family, RESTRICTION_SCORES["unknown"])
            restriction = (
                tag_terms.restriction if words_seen <= tag_end_word else family_score
            )
            findings.append(
                ("notice", phrase, words_seen - phrase_length, [family], restriction)
            )
    return len(words), findings
