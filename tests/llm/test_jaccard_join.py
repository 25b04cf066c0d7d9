"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from countylens.llm.chosen_path import ChosenPath
from countylens.llm.jaccard_join import jaccard_join
from tests.llm.corpus import (
    LONG_DOC_ID,
    documents,
    jaccard,
    edge_case_rows,
    collect_id_text_pairs,
    random_text,
    replace_words,
    component_roots,
    random_words,
)
from tests.support import assert_same_rows


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_clusters(rows):
    """Return each row's cluster membership and the first row of each cluster. ``rows`` must be sorted by ID."""
    shingle_sets = [shingles(text) for _, text in rows]
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if 0.5 < len(shingle_sets[a]) / len(shingle_sets[b]) < 2
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    roots = component_roots(len(rows), edges)
    endpoints = [node for edge in edges for node in edge]
    membership = [
        (rows[i][0], rows[root][0], roots.count(root), endpoints.count(i))
        for i, root in enumerate(roots)
    ]
    return membership, [rows[root] for root in set(roots)]


def corpus():
    base_text = random_text(200, 1)
    shared_prefix = random_text(60, 2)
    chain_words = random_words(400, 3)
    texts = [replace_words(base_text, seed % 7, seed) for seed in range(90)] + [
        base_text.upper()
    ] * 40
    texts += [f"{shared_prefix} {random_text(40, seed)}" for seed in range(100, 160)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        random_text(count, seed) for seed in range(200, 230) for count in (44, 54)
    ] + ["two words", "Two  words", "two"]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (950, replace_words(random_text(30_000, LONG_DOC_ID), 50, 0)),
    ]
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


@pytest.mark.parametrize("bucket_size, block_shingles", [(128, 1 << 19), (4, 10_000)])
def test_clusters_and_edge_counts_match_brute_force(spark, bucket_size, block_shingles):
    rows = corpus()
    docs, (expected_membership, expected_docs) = documents(
        spark, rows[::-1]
    ), brute_force_clusters(rows)
    clusters = jaccard_join(
        docs, search=ChosenPath(bucket_size=bucket_size), block_shingles=block_shingles
    )
    assert_same_rows(clusters.membership(), expected_membership)
    deduplicated_df = clusters.one_per_class()
    assert deduplicated_df.dtypes == docs.dtypes and collect_id_text_pairs(
        deduplicated_df
    ) == collect_id_text_pairs(expected_docs)


def test_handles_empty_input(spark):
    clusters = jaccard_join(documents(spark, []))
    assert clusters.membership().collect() == clusters.one_per_class().collect() == []


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPath(recall=0.9).runs
        < ChosenPath(recall=0.99).runs
        < ChosenPath(recall=0.9999).runs
    )
    assert ChosenPath(threshold=1).runs == 1
    with pytest.raises(ValueError):
        ChosenPath(recall=1)
