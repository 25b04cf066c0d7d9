"""Approximate nearest neighbour search using query-aware LSH (QALSH; Huang, Feng, Zhang, Fang and Ng 2015).

Each random projection of the vectors is stored as a sorted array. A search centres a window on the query's position
in every array and widens the windows iteratively, which is equivalent to rehashing with wider buckets. A vector
counts one *collision* per window that contains it; vectors with enough collisions are verified by exact distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NEIGHBOUR_SCHEMA = "query_id BIGINT, query_key BIGINT, vec_id BIGINT, distance DOUBLE"


@dataclass(frozen=True)
class LshIndexConfig:
    """Parameters for the LSH index.

    At search radius r, each window has a half-width of ``reach`` times r. The radius grows by a factor of at least
    ``growth`` per iteration. A vector within the radius misses the collision threshold with a probability of at
    most ``miss_rate``.
    """

    projections: int = 128
    reach: float = 1.25
    growth: float = 1.15
    miss_rate: float = 0.05
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum number of collisions before a vector's exact distance is computed."""
        collision_prob = 2 * NormalDist().cdf(self.reach) - 1
        collision_dist = NormalDist(
            self.projections * collision_prob,
            math.sqrt(self.projections * collision_prob * (1 - collision_prob)),
        )
        return max(1, math.floor(collision_dist.inv_cdf(self.miss_rate)))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: LshIndexConfig = LshIndexConfig(),
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    Both inputs need ``vec_id`` and ``embedding`` columns. All vectors are indexed, hash-partitioned into blocks of
    about ``block_rows`` so that duplicate embeddings are spread evenly. Every query block is searched against every
    index block, and only the top ``k`` rows per query and index block are merged. Distances are Euclidean, and ties
    are broken by the lower ID.

    A query never matches its own ID or vectors of a different dimension. Rows with a null ID are excluded, as are
    vectors that are null, empty, all zero or contain null or non-finite values. Rows with the same ID and vector
    are deduplicated; queries that share only an ID are ranked separately. Other columns are ignored.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    num_index_blocks, num_query_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (vectors, queries)
    )

    def group_by_tile(df: DataFrame, index_block_sql: str, query_block_sql: str):
        keyed_df = df.distinct().selectExpr(
            "*", "xxhash64(vec_id, embedding) AS key", "size(embedding) AS dimensions"
        )
        keyed_df = keyed_df.selectExpr(
            "*",
            f"{index_block_sql} AS index_block",
            f"{query_block_sql} AS query_block",
        )
        return keyed_df.groupBy("dimensions", "index_block", "query_block")

    def search_tile(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(index_block, query_block, k, config)

    assign_block = "int(pmod(key, {}))".format
    explode_blocks = "explode(sequence(0, {} - 1))".format
    candidates = (
        group_by_tile(
            vectors, assign_block(num_index_blocks), explode_blocks(num_query_blocks)
        )
        .cogroup(
            group_by_tile(
                queries,
                explode_blocks(num_index_blocks),
                assign_block(num_query_blocks),
            )
        )
        .applyInArrow(search_tile, _NEIGHBOUR_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)


def _usable(df: DataFrame) -> DataFrame:
    """Filter to valid vectors, re-aliasing the columns so that both sides of a cogroup can come from one table."""
    # NaN sorts above infinity, and array_contains returns null when there is no match and the array contains a null.
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding").filter(
        """vec_id IS NOT NULL AND NOT array_contains(embedding, float('-inf')) AND array_max(embedding) < float('inf')
        AND (array_max(embedding) != 0 OR array_min(embedding) != 0)"""
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_block(
    index_block: pa.Table, query_block: pa.Table, k: int, config: LshIndexConfig
) -> pa.Table:
    query_indices = [np.empty(0, np.int64)]
    ids = [np.empty(0, np.int64)]
    distances = [np.empty(0)]
    if len(index_block) and len(query_block):
        index = ProjectionIndex(
            index_block["vec_id"].to_numpy(), _to_embedding_matrix(index_block), config
        )
        for query_index, (query_id, query) in enumerate(
            zip(query_block["vec_id"].to_numpy(), _to_embedding_matrix(query_block))
        ):
            neighbour_ids, neighbour_distances, _ = index.search(query, k, query_id)
            query_indices.append(np.full(len(neighbour_ids), query_index))
            ids.append(neighbour_ids)
            distances.append(neighbour_distances)
    query_keys = query_block.select(["vec_id", "key"]).take(
        np.concatenate(query_indices)
    )
    columns = [*query_keys.columns, np.concatenate(ids), np.concatenate(distances)]
    return pa.table(columns, ["query_id", "query_key", "vec_id", "distance"])


class ProjectionIndex:
    """In-memory index of the sorted random projections for one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshIndexConfig):
        self.ids = ids
        self.vectors = vectors
        self.hashing = config
        self.threshold = config.threshold
        self.directions = np.random.default_rng(config.seed).standard_normal(
            (config.projections, vectors.shape[1])
        )
        projected = self.directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self.rows = order.ravel()
        self.keys = self._keyed(np.take_along_axis(projected, order, axis=1)).ravel()

    def _keyed(self, values: np.ndarray) -> np.ndarray:
        """Encode (projection index, value) pairs as complex sort keys.

        Complex numbers sort by their real part first, so one binary search call covers all projections.
        """
        keys = np.empty(values.shape, complex)
        keys.real, keys.imag = np.arange(len(values))[:, None], values
        return keys

    def _places(self, values: np.ndarray, side: str = "left") -> list[int]:
        return np.searchsorted(
            self.keys, self._keyed(values[:, None]).ravel(), side
        ).tolist()

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the IDs and distances of the nearest neighbours found, and the number of candidates verified."""
        centres = self.directions @ query
        starts = stops = self._places(centres)
        collisions = np.zeros(len(self.ids), np.int64)
        is_unverified = self.ids != exclude_id
        neighbour_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        num_verified = 0
        # Start with a tiny radius that is still well above the floating-point error of the projections.
        radius = max(1e-6 * np.abs(query).max(), np.finfo(float).tiny)
        while is_unverified.any():
            half_width = self.hashing.reach * radius
            new_starts, new_stops = self._places(centres - half_width), self._places(
                centres + half_width, "right"
            )
            new_collisions = [
                self.rows[start:stop]
                for start, stop in zip(new_starts + stops, starts + new_stops)
            ]
            collisions += np.bincount(
                np.concatenate(new_collisions), minlength=len(self.ids)
            )
            starts, stops = new_starts, new_stops

            candidates = np.flatnonzero(
                is_unverified & ((collisions >= self.threshold) | np.isinf(half_width))
            )
            is_unverified[candidates] = False
            num_verified += len(candidates)
            neighbour_ids = np.concatenate([neighbour_ids, self.ids[candidates]])
            distances = np.concatenate(
                [
                    distances,
                    np.sqrt(np.square(self.vectors[candidates] - query).sum(axis=1)),
                ]
            )
            top_k = np.lexsort((neighbour_ids, distances))[:k]
            neighbour_ids = neighbour_ids[top_k]
            distances = distances[top_k]

            kth_distance = distances[-1] if len(top_k) == k else np.inf
            if kth_distance <= radius:
                break
            # Collision counts grow no faster than the radius, so skip radii that could not yield new candidates.
            required_growth = self.threshold / collisions.max(
                initial=4, where=is_unverified
            )
            radius = min(
                radius * max(self.hashing.growth, required_growth), kth_distance
            )
        return neighbour_ids, distances, num_verified
