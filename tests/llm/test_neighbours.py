"""Test approximate nearest neighbour search against brute-force results."""

import numpy as np
import pytest

from countylens.llm.neighbours import (
    LshIndexConfig,
    ProjectionIndex,
    find_nearest_neighbours,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS rank", "3 AS distance"
    )


def test_recall_and_exact_distances_across_blocks(spark, many_tasks):
    points = np.random.default_rng(0).standard_normal((1500, 32)).astype(np.float32)
    points[1000:] = points[0]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), block_rows=250
    ).collect()
    assert len(results) == 3000

    hits = 0
    for query_id in range(0, 1500, 5):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.distance, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.distance for row in neighbours] == pytest.approx(
            distances[[row.vec_id for row in neighbours]], rel=1e-12
        )
        expected_ids = np.argsort(distances, kind="stable")[:10].tolist()
        if query_id >= 1000:
            assert [row.vec_id for row in neighbours] == expected_ids
        else:
            hits += len({row.vec_id for row in neighbours} & set(expected_ids))
    assert hits >= 0.95 * 2000


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_search_verifies_few_candidates_at_any_scale(scale):
    points = np.random.default_rng(1).standard_normal((5000, 16)) * scale
    index = ProjectionIndex(np.arange(5000), points, LshIndexConfig())
    hits = total_verified = 0
    for query_id in range(30):
        neighbour_ids, _, num_verified = index.search(points[query_id], 10, query_id)
        hits += len(
            set(neighbour_ids)
            & set(np.argsort(np.linalg.norm(points - points[query_id], axis=1))[1:11])
        )
        total_verified += num_verified
    assert hits >= 0.9 * 300 and total_verified < 0.05 * 30 * 5000


def test_skips_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (2, [1.0, -3.0]), (1, [1.0, 3.0]), (1, [1.0, 3.0])]
    rows += [(None, [1.0, 0.5]), (3, [1.0, 0.0, 0.0])]
    vectors_df = make_vectors_df(
        spark, rows + list(enumerate(invalid_embeddings, start=10))
    )
    expected = [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (1, 1, 0, 3.0),
        (1, 2, 2, 6.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, 6.0),
    ]
    assert sorted(find_nearest_neighbours(vectors_df, vectors_df).collect()) == expected
    empty_df = make_vectors_df(spark, [])
    assert (
        find_nearest_neighbours(empty_df, vectors_df).collect()
        == find_nearest_neighbours(vectors_df, empty_df).collect()
        == []
    )
