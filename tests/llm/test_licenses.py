"""Test license scanning against a reference word search, and license expressions against known results."""

import random
import re
from itertools import product

import pytest

from countylens.llm.license_expressions import RESTRICTION_SCORES, evaluate, to_postfix
from countylens.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpus import documents, edge_case_rows


def reference_search(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    candidates = product(range(len(words)), map(str.split, NOTICES))
    matches = [
        (i, " ".join(phrase))
        for i, phrase in candidates
        if words[i : i + len(phrase)] == phrase
    ]
    return len(words), sorted(matches)


def test_notices_match_reference_search(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "NC",
        "MIT",
        "License",
        "licenses",
        "éMIT",
        "GNU General\nPublic",
        "Apache",
        "K",
    ]
    separators = [" ", "_", "!! ", "", "\N{NO-BREAK SPACE}"]
    rows = [
        (i, "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(60)))
        for i in range(80)
    ]
    rows += edge_case_rows()
    scanned = scan_licenses(documents(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            sorted((hit.word, hit.wording) for hit in row.findings),
        )
        for row in scanned
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *reference_search(text)) for doc_id, text in rows), key=repr
    )
    assert sum(len(matches) for *_, matches in actual) > 100
    assert all(
        (row.restriction > 0) == bool(row.families) == bool(row.findings)
        for row in scanned
    )


def test_spdx_tags_are_parsed_to_end_of_line(spark):
    first = "(MIT OR GPL-2.0+) AND Apache-2.0"
    second = "Unlicense OR CC-BY-4.0"
    text = f"é /* SPDX-License-Identifier: {first} */\nor\n<!-- spdx-license-identifier: {second} -->"
    tagged, empty = scan_licenses(
        documents(spark, [(1, text), (2, "SPDX-License-Identifier:\nMIT")])
    ).collect()
    assert [(hit.word, hit.wording) for hit in tagged.findings] == [
        (1, first),
        (14, second),
        (19, "cc by"),
    ]
    assert tagged.families == ["apache", "cc-by", "gpl", "mit", "public-domain"]
    assert tagged.restriction == RESTRICTION_SCORES["apache"]
    assert empty.families == ["unknown"]


def test_expression_ends_at_next_spdx_tag(spark):
    (row,) = scan_licenses(
        documents(spark, [(1, "SPDX-License-Identifier: ISC " * 20_000)])
    ).collect()
    assert (len(row.findings), row.families) == (20_000, ["isc"])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_operator_precedence():
    assert (
        to_postfix("a OR b AND c WITH d or (e Or f) and g")
        == "a b c d with and or e f or g and or".split()
    )
    assert to_postfix("(" * 5000 + "a" + ")" * 5000) == ["a"]


@pytest.mark.parametrize(
    "expression, restriction",
    [
        ("MIT OR AGPL-3.0-only", 0.2),
        ("MIT OR GPL-3.0 AND CC-BY-NC-SA-4.0", 0.2),
        ("(MIT OR GPL-3.0) AND CC-BY-SA-4.0", 0.6),
        ("GPL-2.0 WITH Classpath-exception-2.0 AND 0BSD", 0.525),
        ("LicenseRef-Own", 0.9),
    ],
)
def test_expression_restriction_score(expression, restriction):
    assert evaluate(expression).restriction == pytest.approx(restriction)


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "MIT MIT", "(MIT", "MIT)", "()", "MIT (ISC)"],
)
def test_malformed_expressions_are_unknown(expression):
    assert evaluate(expression).families == {"unknown"}
