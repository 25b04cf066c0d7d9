"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.frames import create_small_df
from countylens.sqltext import identifier

_PROFILED_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return non-null, null and exact distinct counts, plus min and max, for each bigint, double and string column.

    A single scan groups by column and value, so neither skew nor high cardinality overloads a task.
    """

    def build_cell_struct(position: int, name: str, data_type: str) -> Column:
        values = {
            field: F.col(identifier(name)) if field_type == data_type else F.lit(None)
            for field, field_type in _PROFILED_TYPES.items()
        }
        return F.struct(
            F.lit(position).alias("position"),
            *(
                values[field].cast(_PROFILED_TYPES[field]).alias(field)
                for field in _PROFILED_TYPES
            ),
        )

    columns = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    stats_df = (
        df.select(
            F.inline(
                F.array(
                    [build_cell_struct(*column) for column in columns or [(0, "", "")]]
                )
            )
        )
        .groupBy("position", *_PROFILED_TYPES)
        .count()
        .selectExpr(
            "*",
            "coalesce(real, whole) AS number",
            "coalesce(real, whole, length(text)) IS NOT NULL AS is_set",
        )
        .groupBy("position")
        .agg(
            F.expr("sum(count) FILTER (WHERE is_set) AS filled"),
            F.expr("sum(count) FILTER (WHERE NOT is_set) AS missing"),
            F.expr("count_if(is_set) AS distinct_values"),
            *(
                F.expr(f"{agg}({col}) AS {agg}_{col}")
                for col in ("number", "text")
                for agg in ("min", "max")
            ),
        )
    )
    schema_df = create_small_df(
        df.sparkSession, columns, "position INT, column_name STRING, stored_type STRING"
    )
    return schema_df.join(stats_df, "position", "left").fillna(
        0, ["filled", "missing", "distinct_values"]
    )
