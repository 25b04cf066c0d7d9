"""Row numbers and consecutive differences over a global sort order, without moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.workspace import checkpoint

# monotonically_increasing_id stores the row index within a partition in the lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding the partition id (``_run``) and the row index within it (``_row``).

    Ties are broken by source partition id, so even a heavily skewed value is spread across many partitions.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _run",
            f"monotonically_increasing_id() & {_ROW_MASK} AS _row",
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number in the given order, and return the result with the total row count.

    The sorted data is checkpointed to keep partition boundaries stable. Only per-partition counts are collected.
    """
    sorted_df = checkpoint(_sort_into_partitions(df, order_by))
    counts = dict(sorted_df.groupBy("_run").count().collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
            initial=1,
        )
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_run] + _row"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_run", "_row"), sum(
        counts.values()
    )


def sum_squared_differences(
    df: DataFrame, value_col: str, order_by: Sequence[Column | str]
) -> float:
    """Return the sum of squared differences between consecutive values, sorted by ``order_by`` and then by value.

    Each partition is summed locally. Differences across boundaries come from one collected row per partition.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            values = batch["value"].to_numpy()
            summary = summary or {
                "run": batch["_run"][0].as_py(),
                "inside": 0.0,
                "head": values[0],
                "tail": values[0],
            }
            summary["inside"] += np.square(
                np.diff(values, prepend=summary["tail"])
            ).sum()
            summary["tail"] = values[-1]
        if summary:
            yield pa.RecordBatch.from_pylist([summary])

    sorted_df = _sort_into_partitions(df, [*order_by, value_col]).select(
        "_run", F.col(value_col).cast("double").alias("value")
    )
    summaries = sorted(
        sorted_df.mapInArrow(
            summarize_partition, "run BIGINT, inside DOUBLE, head DOUBLE, tail DOUBLE"
        ).collect()
    )
    boundary_sum = sum(
        (curr.head - prev.tail) ** 2 for prev, curr in zip(summaries, summaries[1:])
    )
    return float(sum(summary.inside for summary in summaries) + boundary_sum)
