"""Benchmark contamination detection using approximate string matching with a q-gram filter.

Follows Rasmussen, Stoye and Myers (2006). If w characters match with at most k edits, the two strings share
at least w + 1 - q(k + 1) q-grams on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted in
overlapping diagonal bands, and only bands that reach this bound are aligned. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm.batches import slice_text_batches
from countylens.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    sanitize_text,
    row_as_struct,
)
from countylens.llm.qgrams import QGramIndex, MatchTolerance
from countylens.operators.joins import join_lookup
from countylens.workspace import checkpoint, checkpoint_with_metrics

BLOCK_CHARS = 1 << 20
_MATCH_SCHEMA = "id_key BIGINT, text_key BIGINT, item_id BIGINT, start BIGINT, end BIGINT, edits BIGINT"
_MATCH_AGGREGATES = {"start": "min", "end": "max", "edits": "min"}


@dataclass(frozen=True)
class ContaminationResult:
    """The input ``docs`` and their benchmark ``overlaps``, with one overlap row per matching document and item."""

    docs: DataFrame
    overlaps: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` and ``overlaps`` for every input row.

        Each overlap has the ``item_id``, the minimum ``edits`` across its matching windows, and the ``start`` and
        ``end`` of their span in the document. Offsets are in code points and accurate to within the edit budget.
        """
        overlaps_agg = F.expr(
            "sort_array(collect_list(struct(item_id, start, end, edits))) AS found"
        )
        keyed_df = self.docs.select(doc_id(), *key_columns())
        return join_lookup(
            keyed_df, self.overlaps.groupBy(DOC_KEY).agg(overlaps_agg), DOC_KEY, "left"
        ).selectExpr(
            "doc_id",
            "found IS NOT NULL AS contaminated",
            "bigint(coalesce(array_size(found), 0)) AS n_items",
            "coalesce(found, array()) AS `overlaps`",
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated rows with all their original columns."""
        keyed_df = self.docs.select(row_as_struct(self.docs), *key_columns())
        return join_lookup(
            keyed_df, self.overlaps.select(DOC_KEY).distinct(), DOC_KEY, "left_anti"
        ).select("row.*")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> ContaminationResult:
    """Search each document for every window of every item in ``benchmark_df`` (``item_id``, ``text``).

    Matching is case-insensitive and treats each run of non-alphanumeric characters as one space. The benchmark
    is hash-partitioned into blocks of about ``block_chars`` characters. Blocks are broadcast one at a time and
    the documents are scanned against each, which avoids shuffling the document text.

    Null or empty texts and items shorter than ``tolerance.min_chars`` never match. Items are deduplicated.
    Duplicate rows and rows with null IDs are processed like any other row. Other columns are ignored.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"), sanitize_text()
    ).distinct()
    items_df, metrics = checkpoint_with_metrics(
        items_df, chars="coalesce(sum(length(text) + 8), 0)"
    )
    num_blocks = max(1, -(-metrics["chars"] // block_chars))
    texts_df = docs_df.select(*key_columns(), sanitize_text())
    overlap_dfs = [
        _find_overlaps(
            texts_df,
            items_df.filter(
                f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
            ).toArrow(),
            tolerance,
        )
        for block in range(num_blocks)
    ]
    return ContaminationResult(docs_df, reduce(DataFrame.union, overlap_dfs))


def _find_overlaps(
    texts_df: DataFrame, items: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    broadcast_items = texts_df.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        index = QGramIndex(item_texts, tolerance)
        for batch in slice_text_batches(batches):
            for matches in index.search(batch["text"]):
                # A passage matches many windows, so pre-aggregate them within the task before the shuffle.
                grouped = pa.table(matches._asdict()).group_by(
                    ["text", "item"], use_threads=False
                )
                for aggregated in grouped.aggregate(
                    list(_MATCH_AGGREGATES.items())
                ).to_batches():
                    text_idx, item_idx, *measures = aggregated.columns
                    columns = [
                        *batch.select(DOC_KEY).take(text_idx).columns,
                        item_ids.take(item_idx),
                        *measures,
                    ]
                    yield pa.record_batch(
                        columns, [*DOC_KEY, "item_id", *_MATCH_AGGREGATES]
                    )

    overlaps_df = checkpoint(
        texts_df.mapInArrow(search_partition, _MATCH_SCHEMA)
        .groupBy(*DOC_KEY, "item_id")
        .agg(
            *(
                F.call_function(agg_func, name).alias(name)
                for name, agg_func in _MATCH_AGGREGATES.items()
            )
        )
    )
    broadcast_items.unpersist()
    return overlaps_df
