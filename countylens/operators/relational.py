"""Helpers for common relational operations that need more than one Spark call."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from countylens.sqltext import identifier


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key, with nulls ranked lowest.

    Ties are broken by the remaining columns in alphabetical order, so the result is deterministic.
    Partial aggregation reduces each key before the shuffle, however many rows it has.
    """
    sort_cols = [*order_by, *sorted(set(df.columns) - {*keys, *order_by})]
    if not sort_cols:
        return df.distinct()
    max_row = F.expr(f"max(struct({', '.join(map(identifier, sort_cols))})) AS _winner")
    select_exprs = [
        identifier(name) if name in keys else f"_winner.{identifier(name)}"
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(max_row).selectExpr(*select_exprs)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def select_numeric_columns(df: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.selectExpr(*map(identifier, numeric_cols))


def preview_rows(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows and their ``position``, sorted by ``order_by`` then other columns, nulls last."""
    sort_cols = [*order_by, *sorted(set(df.columns) - set(order_by))]
    sort_exprs = [F.asc_nulls_last(name) for name in sort_cols]
    head_df = df.orderBy(*sort_exprs).limit(limit)
    return head_df.select(
        F.row_number().over(Window.orderBy(*sort_exprs)).alias("position"), "*"
    )
