"""Test decontamination against full, unbanded alignment. The passages are synthetic and deliberately corrupted."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from countylens.llm import qgrams
from countylens.llm.decontamination import find_contamination
from countylens.llm.qgrams import QGramIndex, MatchTolerance
from tests.llm.corpus import (
    LONG_DOC_ID,
    documents,
    edge_case_rows,
    collect_id_text_pairs,
    random_text,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "y", "y" + text[pos]]) + text[pos + 1 :]
    return text


def min_edit_distance(pattern, text):
    code_points = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, int)
    for char in pattern:
        cost = np.concatenate(
            [
                cost[:1] + 1,
                np.minimum(cost[:-1] + (code_points != ord(char)), cost[1:] + 1),
            ]
        )
        cost = np.minimum.accumulate(cost - positions) + positions
    return cost.min()


def brute_force_alignment(texts, items, tolerance):
    texts, items = (
        [" ".join(re.findall(r"[^\W_]+", text.lower())) for text in strings]
        for strings in (texts, items)
    )
    distances = {}
    for item_idx, item in enumerate(items):
        width = min(len(item), tolerance.window)
        max_edits = min(
            width * tolerance.edits // tolerance.window, width // tolerance.q - 1
        )
        starts = range(len(item) - width + 1)
        for text_idx, text in enumerate(texts):
            edits = min(
                min_edit_distance(item[start : start + width], text) for start in starts
            )
            if edits <= max_edits and len(item) >= tolerance.min_chars:
                distances[text_idx, item_idx] = edits
    return distances


@pytest.mark.parametrize(
    "tolerance, hits_at_once",
    [(MatchTolerance(), 200_000), (MatchTolerance(30, 4, 7, 5, 10), 40)],
)
def test_qgram_search_matches_brute_force(monkeypatch, tolerance, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    items = [random_text(count, count) for count in (1, 5, 9, 14, 20)] + ["ab" * 45, ""]
    texts = [""]
    for i in range(140):
        passage = apply_random_edits(
            items[1 + i % 5][rng.choice([0, 0, 3, 9]) :], rng.randrange(10), rng
        )
        texts.append(
            f"{random_text(i % 3, 100 + i)} {passage.upper()} {random_text(i % 2, -i)}".strip()
        )
    texts += [items[3][:40], items[3][40:]]

    actual = {}
    for matches in QGramIndex(pa.array(items), tolerance).search(pa.array(texts)):
        for text_idx, item_idx, edits in zip(matches.text, matches.item, matches.edits):
            actual[text_idx, item_idx] = min(
                edits, actual.get((text_idx, item_idx), edits)
            )
    assert actual == brute_force_alignment(texts, items, tolerance)
    assert 30 < len(actual) < 135


@pytest.mark.parametrize("edits", [3, 6, 7])
def test_matches_passages_at_any_item_offset(edits):
    item = "".join(random.Random(0).choices("abcdefgh", k=123))
    texts = []
    for start in range(len(item) - 79):
        passage = list(item[start : start + 80])
        passage[10 : 10 * edits + 1 : 10] = "y" * edits
        texts.append("".join(passage))

    actual = {}
    for matches in QGramIndex(pa.array([item]), MatchTolerance()).search(
        pa.array(texts)
    ):
        for text_idx, distance in zip(matches.text, matches.edits):
            actual[text_idx] = min(distance, actual.get(text_idx, distance))
    assert actual == (
        dict.fromkeys(range(len(texts)), edits)
        if edits <= MatchTolerance().edits
        else {}
    )


@pytest.mark.parametrize("block_chars", [1 << 20, 300])
def test_reports_and_removes_contaminated_documents(spark, block_chars):
    item1 = random_text(40, 1)
    item2 = random_text(50, 2)
    prefix = random_text(30_000, 3) + " …  "
    items = [
        (1, item1),
        (1, item1),
        (2, item2),
        (None, random_text(30, 4)),
        (3, None),
        (4, ""),
        (5, "ba"),
    ]
    contaminated = [
        (1, f"{prefix}{item1.upper()}!"),
        (2, f"{item2[50:170]}\n{apply_random_edits(item1, 9, random.Random(0))}"),
    ]
    contaminated += [
        (None, random_text(30, 4)),
        (LONG_DOC_ID, item2),
        (3, item1),
        (3, item1),
    ]
    clean = [(4, item1[:60]), *edge_case_rows()]
    docs = documents(spark, contaminated + clean)
    result = find_contamination(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA), block_chars=block_chars
    )

    report = result.report().collect()
    flagged = [
        (row.doc_id, [overlap.item_id for overlap in row.overlaps])
        for row in report
        if row.contaminated
    ]
    assert sorted(flagged, key=repr) == [
        (1, [1]),
        (2, [1, 2]),
        (3, [1]),
        (3, [1]),
        (LONG_DOC_ID, [2]),
        (None, [None]),
    ]
    assert len(report) == len(contaminated + clean)
    assert next(row.overlaps for row in report if row.doc_id == 1) == [
        (1, len(prefix), len(prefix + item1), 0)
    ]
    assert result.clean_documents().dtypes == docs.dtypes and collect_id_text_pairs(
        result.clean_documents()
    ) == collect_id_text_pairs(clean)


def test_handles_empty_inputs(spark):
    empty_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, random_text(20, 1))], BENCHMARK_SCHEMA)
    assert (
        find_contamination(documents(spark, []), benchmark_df).report().collect() == []
    )
    assert find_contamination(
        documents(spark, [(1, "text")]), empty_df
    ).report().collect() == [(1, False, 0, [])]
