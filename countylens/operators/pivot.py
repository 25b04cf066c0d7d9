"""Pivot and unpivot between long and wide formats, inferring the pivot columns from the data."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens import sqltext
from countylens.frames import collect_bounded

_PIVOT_VALUE = "pivot_value"


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str] | None = None,
) -> DataFrame:
    """Group by ``keys`` and sum ``value_col`` into one column per string in ``pivot_col``. Empty cells are null.

    ``pivot_values`` defaults to all distinct non-null values. Each column is named after its sanitized, lowercased
    value, with a numeric suffix on collision. The original value is stored in the column metadata.
    """
    if pivot_values is None:
        limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        distinct_rows = collect_bounded(
            df.select(pivot_col).dropna().distinct(),
            limit,
            f"values of {pivot_col!r} to pivot",
        )
        pivot_values = sorted(row[0] for row in distinct_rows)
    if not pivot_values:
        return df.select(*keys).distinct()
    agg_exprs = [
        F.sum(F.when(F.col(pivot_col) == value, F.col(value_col))).alias(
            name, metadata={_PIVOT_VALUE: value}
        )
        for value, name in zip(pivot_values, _unique_column_names(pivot_values, keys))
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def _unique_column_names(values: Iterable[str], reserved: Iterable[str]) -> list[str]:
    used_names = {name.lower() for name in reserved}
    names = []
    for value in values:
        name = base_name = re.sub(r"[^a-z0-9]+", "_", value.lower()) or "blank"
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names.append(name)
    return names


def unpivot_cells(
    wide_df: DataFrame, pivot_col: str, value_col: str, value_type: str = "bigint"
) -> DataFrame:
    """Unpivot a ``pivot_sum`` result to one row per cell, keeping nulls and restoring the original pivot values."""
    keys = [
        sqltext.identifier(field.name)
        for field in wide_df.schema
        if _PIVOT_VALUE not in field.metadata
    ]
    cells = [
        f"struct({sqltext.string(field.metadata[_PIVOT_VALUE])}, {sqltext.identifier(field.name)} AS cell)"
        for field in wide_df.schema
        if _PIVOT_VALUE in field.metadata
    ]
    cell_type = f"STRUCT<{sqltext.identifier(pivot_col)}: STRING, {sqltext.identifier(value_col)}: {value_type}>"
    return wide_df.selectExpr(
        *keys, f"inline(CAST(array({', '.join(cells)}) AS ARRAY<{cell_type}>))"
    )
