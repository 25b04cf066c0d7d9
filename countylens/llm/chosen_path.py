"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen 2018).

Each run starts by bucketing sets that share a sampled token. Oversized buckets are split recursively on further
sampled tokens, selected by the bucket's path. Small buckets are searched by brute force. As in the paper, each
set is represented by a fixed number of MinHash samples of its tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm.batches import (
    mixed,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    unpack_arrays,
)
from countylens.operators.joins import join_lookup
from countylens.workspace import checkpoint_with_metrics

SKETCH_TOKENS = 128
_TOKENS_PER_CHUNK = 1 << 15
_PAIRS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class ChosenPath:
    """Search parameters that find pairs at or above the similarity ``threshold`` with probability at least ``recall``.

    Buckets of up to ``bucket_size`` sets are searched by brute force. A larger bucket goes to exact comparison
    as is after ``splits`` splits, or if it is a cluster of near-duplicates, which splitting would only replicate.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_size: int = 128
    splits: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def tokens_per_split(self) -> int:
        """Largest token count (1 to 8) on which a pair at the threshold collides with probability at least 0.5."""
        return max(
            (count for count in range(1, 9) if self.threshold**count >= 0.5), default=1
        )

    @property
    def branches(self) -> int:
        """Branching factor at which a pair at the threshold is expected to share at least one child bucket."""
        return math.ceil(self.threshold**-self.tokens_per_split)

    @property
    def runs(self) -> int:
        """Number of runs needed to reach the target recall, even for pairs that go through every split."""
        survival_prob = 1.0
        for _ in range(self.splits):
            survival_prob = (
                1
                - (1 - self.threshold**self.tokens_per_split * survival_prob)
                ** self.branches
            )
        miss_prob = 1 - self.threshold * survival_prob
        return (
            math.ceil(math.log(0.99 * (1 - self.recall), miss_prob)) if miss_prob else 1
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch tokens for a candidate pair. Uses the remaining 1% of the false negative budget."""
        n, p = SKETCH_TOKENS, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            matches
            for matches, miss_prob in enumerate(binomial_cdf)
            if miss_prob > 0.01 * (1 - self.recall)
        )

    def sample(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one 64-bit MinHash per run and a sketch of 16-bit MinHashes for each non-empty set of hashes."""
        num_hashes = self.runs + SKETCH_TOKENS
        permutations = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=num_hashes, dtype=np.uint64
            )
            | 1
        )
        minhashes = np.empty((num_hashes, len(offsets) - 1), np.uint64)
        for chunk in chunk_by_size(np.diff(offsets), _TOKENS_PER_CHUNK):
            chunk_tokens = tokens[offsets[chunk.start] : offsets[chunk.stop]]
            starts = offsets[chunk] - offsets[chunk.start]
            for row, permutation in zip(minhashes, permutations):
                row[chunk] = np.minimum.reduceat(chunk_tokens * permutation, starts)
        minhashes = mixed(np.ascontiguousarray(minhashes.T))
        return minhashes[:, : self.runs].astype(np.int64), minhashes[
            :, self.runs :
        ].astype(np.uint16)


def find_candidate_edges(sets_df: DataFrame, config: ChosenPath) -> DataFrame:
    """Return edges ``(a, b)`` that connect all candidate pairs in ``sets_df`` (``node``, ``roots``, ``sketch``).

    Each bucket emits fewer edges than it has members, regardless of how many candidate pairs it contains.
    """
    frontier_df = sets_df.selectExpr("node", "sketch", "explode(roots) AS path")
    small_bucket_dfs, dense_edge_dfs = [], []
    for depth in range(config.splits + 1):
        stats_df = frontier_df.groupBy("path").agg(
            F.count("*").alias("members"), F.min("node").alias("first_node")
        )
        bucketed_df = join_lookup(frontier_df, stats_df.filter("members > 1"), ["path"])
        bucketed_df, metrics = checkpoint_with_metrics(
            bucketed_df, crowded=f"count_if(members > {config.bucket_size})"
        )
        small_bucket_dfs.append(
            bucketed_df.filter(F.col("members") <= config.bucket_size)
        )
        if not metrics["crowded"]:
            break
        oversized_df = bucketed_df.filter(F.col("members") > config.bucket_size)
        oversized_df = (
            _with_dense_flag(oversized_df, config)
            if depth < config.splits
            else oversized_df.withColumn("dense", F.lit(True))
        )
        dense_edge_dfs.append(oversized_df.filter("dense").select("first_node", "node"))
        frontier_df = oversized_df.filter("NOT dense").selectExpr(
            "node", "sketch", f"explode({_child_paths_sql(config)}) AS path"
        )

    bucket_agg = F.expr("collect_list(struct(node, sketch)) AS bucket")
    buckets_df = (
        reduce(DataFrame.union, small_bucket_dfs)
        .groupBy("path")
        .agg(bucket_agg)
        .select("bucket")
    )
    edges_df = buckets_df.mapInArrow(
        lambda batches: _brute_force_buckets(batches, config.least_agreement),
        "a BIGINT, b BIGINT",
    )
    return reduce(DataFrame.union, dense_edge_dfs, edges_df)


def _with_dense_flag(oversized_df: DataFrame, config: ChosenPath) -> DataFrame:
    """Flag buckets as ``dense`` if their mean sketch agreement with the first member meets the candidate threshold."""
    first_df = oversized_df.filter("node = first_node").selectExpr(
        "path", "sketch AS first_sketch"
    )
    match_sql = (
        "place -> substring(sketch, place, 2) = substring(first_sketch, place, 2)"
    )
    dense_sql = f"avg(size(filter(sequence(1, {2 * SKETCH_TOKENS}, 2), {match_sql}))) >= {config.least_agreement} AS dense"
    return join_lookup(
        oversized_df,
        join_lookup(oversized_df, first_df, ["path"])
        .groupBy("path")
        .agg(F.expr(dense_sql)),
        ["path"],
    )


def _child_paths_sql(config: ChosenPath) -> str:
    """Build the SQL for a set's child paths. The parent path's hash selects which sketch tokens extend it."""

    def token_sql(branch: int, index: int) -> str:
        return f"substring(sketch, 2 * pmod(hash(path, {branch}, {index}), {SKETCH_TOKENS}) + 1, 2)"

    paths = [
        f"xxhash64(path, {branch}, {', '.join(token_sql(branch, index) for index in range(config.tokens_per_split))})"
        for branch in range(config.branches)
    ]
    return f"array({', '.join(paths)})"


def _brute_force_buckets(
    batches: Iterator[pa.RecordBatch], min_matches: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["bucket"].value_lengths().to_numpy().astype(np.int64)
        for chunk in chunk_by_size(sizes * (sizes - 1) // 2, _PAIRS_PER_CHUNK):
            nodes, sketches = batch["bucket"][chunk].flatten().flatten()
            order = np.lexsort(
                (
                    nodes.to_numpy(),
                    np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk]),
                )
            )
            nodes = nodes.to_numpy()[order]
            sketches = unpack_arrays(sketches, np.uint16)[0].reshape(-1, SKETCH_TOKENS)[
                order
            ]
            indices = np.arange(len(nodes))
            pair_counts = (
                np.repeat(lengths_to_offsets(sizes[chunk])[1:], sizes[chunk])
                - indices
                - 1
            )
            left = np.repeat(indices, pair_counts)
            right = concat_ranges(indices + 1, pair_counts)
            is_candidate = (sketches[left] == sketches[right]).sum(
                axis=1, dtype=np.uint8
            ) >= min_matches
            roots = label_components(
                len(nodes), left[is_candidate], right[is_candidate]
            )
            yield pa.record_batch(
                {"a": nodes[roots[roots != indices]], "b": nodes[roots != indices]}
            )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, reducing a task's edges to a forest."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
