"""Test PII seed detection against reference regexes, and pattern bootstrapping. Addresses and numbers are synthetic."""

import random
import re

from countylens.llm import personal_data
from countylens.llm.personal_data import (
    LEARNED_KIND,
    BootstrapConfig,
    find_personal_data,
)
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, random_text


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.example",
        "@",
        ".",
        "_x",
        "10.0.0.255",
        "256",
        "0000000000007",
        "4111 1111-1111 1111",
        "😀",
        "é",
    ]
    fragments += [
        "+1 (555) 010-0199",
        "+",
        "-",
        "1",
        " ",
        " ",
        "\n",
        ", ",
        "123456789015@c.example",
    ]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=30))) for i in range(300)]
    rows += [rows[0], (0, "other@d.example"), (None, "1.2.3.4"), *edge_case_rows()]
    docs_df = documents(spark, rows)
    actual = [
        (
            row.doc_id,
            [
                (span.kind, span.start, span.end)
                for span in row.spans
                if span.kind != LEARNED_KIND
            ],
        )
        for row in find_personal_data(
            docs_df, settings=BootstrapConfig(iterations=1)
        ).documents.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, reference_seed_spans(text)) for doc_id, text in rows), key=repr
    )
    assert {kind for _, spans in actual for kind, *_ in spans} == set(RULES)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(personal_data._extract_mentions(docs_df)),
    )


def test_bootstrapping_finds_unseen_identifiers_across_iterations(spark):
    accounts = [f"AC-77{i:03}" for i in range(12)]
    phrases = [f"reach customer user{i}@mail.example" for i in range(80)]
    phrases += [f"reach customer {account}" for account in accounts]
    phrases += [
        f"billed under {account}"
        for account in [*accounts, "K-100001", "K-100002", "K-100003", "ZX-900100"]
    ]
    phrases += [f"order number ON-{i:06}" for i in range(30)] + [
        "order number 10.1.1.1"
    ] * 100
    rows = [
        (i, f"{random_text(4, i)} {text} {random_text(4, -i)}")
        for i, text in enumerate(phrases)
    ]
    known_df = spark.createDataFrame(
        [(f"K-10000{i}",) for i in (1, 2, 3)] + [(None,)], "value STRING"
    )

    def run_bootstrap(iterations):
        result = find_personal_data(
            documents(spark, rows), known_df, BootstrapConfig(iterations=iterations)
        )
        spans = [
            (rows[row.doc_id][1], span)
            for row in result.documents.collect()
            for span in row.spans
        ]
        values = {
            text[span.start : span.end]
            for text, span in spans
            if span.kind == LEARNED_KIND
        }
        return values - {row.value for row in known_df.collect()}, {
            row.pattern for row in result.patterns.collect()
        }

    assert run_bootstrap(1) == (set(accounts), {"customer _", "reach customer _"})
    assert run_bootstrap(2) == (
        {*accounts, "ZX-900100"},
        {"customer _", "reach customer _", "under _", "billed under _"},
    )


def test_handles_long_tokens_and_many_matches(spark):
    rows = [
        (1, "7" * 300_000),
        (2, "a" * 300_000 + " 1"),
        (3, "a@b" + ".c" * 100_000),
        (4, "1.2.3.4, " * 20_000),
    ]
    result_df = find_personal_data(
        documents(spark, rows), settings=BootstrapConfig(iterations=1)
    ).documents
    assert sorted(result_df.selectExpr("doc_id", "size(spans)").collect()) == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 20_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).documents.collect() == []
