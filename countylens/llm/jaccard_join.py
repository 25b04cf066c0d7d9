"""Similarity self-join of documents using the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The Chosen Path algorithm then groups candidate sets into clusters,
and all similarities within a cluster are computed exactly, one tile (a pair of size-bounded blocks) per call. Each
tile returns match counts and a spanning forest rather than the matching pairs, so even very large clusters are
distributed across tasks and shuffle few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm.batches import (
    offsets_to_segment_ids,
    pack_arrays,
    map_texts_packed,
    slice_text_batches,
    unpack_arrays,
)
from countylens.llm.chosen_path import (
    ChosenPath,
    find_candidate_edges,
    label_components,
)
from countylens.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    sanitize_text,
    row_as_struct,
)
from countylens.llm.words import build_shingle_sets
from countylens.operators.components import connected_components
from countylens.operators.joins import Lookup, join_lookup
from countylens.workspace import checkpoint

BLOCK_SHINGLES = 1 << 19
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 512
_MAX_MATRIX_CELLS = 1 << 22
_SKETCH_SCHEMA = "doc_id BIGINT, id_key BIGINT, text_key BIGINT, digest BINARY, size BIGINT, roots ARRAY<BIGINT>, sketch BINARY"


@dataclass(frozen=True)
class SimilarityClusters:
    """Clusters of similar ``docs``, defined as the connected components of the similarity graph."""

    docs: DataFrame
    _members: DataFrame

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (lowest ID in its cluster), ``class_size`` and ``n_links`` (degree)."""
        return self._members.select("doc_id", "class_id", "class_size", "n_links")

    def one_per_class(self) -> DataFrame:
        """Return the row with the lowest ID in each cluster, preserving all columns."""
        first_row_count = F.expr("count_if(is_first) AS first_rows")
        duplicate_keys = Lookup.of(
            self._members.filter("class_size > 1")
            .groupBy(DOC_KEY)
            .agg(first_row_count)
            .filter("first_rows != 1")
        )
        keyed_docs = self.docs.select(row_as_struct(self.docs), *key_columns())
        deduplicated = join_lookup(keyed_docs, duplicate_keys, DOC_KEY, "left_anti")
        tied_keys = duplicate_keys.rows.filter("first_rows > 1")
        if not tied_keys.isEmpty():
            tied_docs = join_lookup(keyed_docs, tied_keys, DOC_KEY, "left_semi")
            deduplicated = deduplicated.unionByName(
                tied_docs.groupBy(DOC_KEY).agg(
                    F.min_by("row", F.to_json("row")).alias("row")
                )
            )
        return deduplicated.select("row.*")


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    search: ChosenPath = ChosenPath(),
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarityClusters:
    """Cluster rows by linking those whose shingle sets have a Jaccard similarity of at least ``search.threshold``.

    A shingle is ``shingle_size`` consecutive lowercased words, represented by a 64-bit hash. Shorter texts form a
    single shingle, so null, empty and blank texts are duplicates of each other. Every match is verified exactly.
    Repeated rows are linked like any other duplicates, null IDs sort last, and other columns are ignored.
    """
    sketches = checkpoint(
        _sketch_documents(docs, shingle_size, search).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    digest_counts = sketches.groupBy("digest").agg(
        F.min("row_id").alias("node"), F.count("*").alias("copies")
    )
    doc_nodes = join_lookup(
        sketches, digest_counts.filter("copies > 1"), ["digest"], "left"
    )
    doc_nodes = doc_nodes.withColumns(
        {"node": F.coalesce("node", "row_id"), "copies": F.coalesce("copies", F.lit(1))}
    )
    distinct_sets = doc_nodes.filter("node = row_id")

    candidate_clusters = connected_components(
        find_candidate_edges(distinct_sets, search)
    ).toDF("node", "cluster")
    candidates = checkpoint(
        join_lookup(
            distinct_sets.select("node", *DOC_KEY, "size", "copies"),
            candidate_clusters,
            ["node"],
        )
    )
    matches = checkpoint(
        _verify_candidates(
            docs, candidates, shingle_size, search.threshold, block_shingles
        )
    )

    components = connected_components(matches.selectExpr("root AS a", "node AS b"))
    matched_nodes = join_lookup(
        matches.groupBy("node").agg(F.sum("links").alias("links")), components, ["node"]
    )
    doc_nodes = join_lookup(doc_nodes, matched_nodes, ["node"], "left").selectExpr(
        "doc_id",
        *DOC_KEY,
        "coalesce(component, node) AS component",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    representative = F.min(F.struct(*DOC_KEY, "doc_id")).alias("head")
    component_stats = (
        doc_nodes.filter("n_links > 0")
        .groupBy("component")
        .agg(representative, F.count("*").alias("size"))
    )
    members = join_lookup(doc_nodes, component_stats, ["component"], "left").selectExpr(
        "doc_id",
        *DOC_KEY,
        "coalesce(head.doc_id, doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "n_links",
        "head IS NULL OR (head.id_key = id_key AND head.text_key = text_key) AS is_first",
    )
    return SimilarityClusters(docs, members)


def _sketch_documents(
    docs: DataFrame, shingle_size: int, search: ChosenPath
) -> DataFrame:
    """Compute the 128-bit digest, size and sampled tokens of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_size)
            roots, sketches = search.sample(shingles, offsets)
            row_offsets = np.arange(len(offsets), dtype=np.int32)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", *DOC_KEY)},
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in zip(offsets, offsets[1:])
                    ],
                    "size": np.diff(offsets),
                    "roots": pa.ListArray.from_arrays(
                        row_offsets * roots.shape[1], roots.ravel()
                    ),
                    "sketch": pack_arrays(
                        sketches.ravel(), row_offsets * sketches.shape[1]
                    ),
                }
            )

    return docs.select(doc_id(), *key_columns(), sanitize_text()).mapInArrow(
        sketch_batches, _SKETCH_SCHEMA
    )


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    shingle_size: int,
    threshold: float,
    block_shingles: int,
) -> DataFrame:
    """Return one row per tile and matched ``node``, with its matching row count (``links``) and component ``root``."""

    def compare_group(tile_key: tuple, shingle_sets: pa.Table) -> pa.Table:
        _, low_block, high_block = (scalar.as_py() for scalar in tile_key)
        return _compare_tile(
            shingle_sets.sort_by("node"), low_block, high_block, threshold
        )

    shingles = map_texts_packed(
        lambda texts: build_shingle_sets(texts, shingle_size), sanitize_text()
    )
    cluster_weight = F.sum(F.greatest("size", F.lit(_MIN_WEIGHT)))
    block_counts = candidates.groupBy("cluster").agg(
        F.ceil(cluster_weight / block_shingles).alias("blocks")
    )
    candidate_texts = join_lookup(
        docs.select(*key_columns(), "text"),
        join_lookup(candidates, block_counts, ["cluster"]),
        DOC_KEY,
    )
    return (
        candidate_texts.dropDuplicates(["node"])
        .select("cluster", "node", "copies", "blocks", shingles.alias("shingles"))
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
        .groupBy("cluster", "low", "high")
        .applyInArrow(compare_group, "node BIGINT, root BIGINT, links BIGINT")
    )


def _compare_tile(
    shingle_sets: pa.Table, low_block: int, high_block: int, threshold: float
) -> pa.Table:
    nodes, copy_counts, block_ids = (
        shingle_sets[name].to_numpy() for name in ("node", "copies", "block")
    )
    shingles, offsets = unpack_arrays(
        shingle_sets["shingles"].combine_chunks(), np.int64
    )
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    sizes = np.diff(offsets)
    intersections = _count_intersections(shingles, offsets, left, right)
    is_similar = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    ) & (left[:, None] != right)

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left], link_counts[right] = (
        is_similar @ copy_counts[right],
        copy_counts[left] @ is_similar,
    )
    left_matches, right_matches = is_similar.nonzero()
    roots = label_components(len(nodes), left[left_matches], right[right_matches])
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _count_intersections(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying incidence matrices.

    Only shingles that occur in multiple sets get a column, so a set's intersection with itself is undercounted.
    """
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    set_ids = offsets_to_segment_ids(offsets)[shared_mask]
    columns = (np.cumsum(is_shared, dtype=np.int32) - 1)[codes[shared_mask]]
    num_sets = len(offsets) - 1
    num_columns = int(is_shared.sum())
    chunk_size = max(1, _MAX_MATRIX_CELLS // num_sets)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (num_sets, min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
