"""Compute the data for histograms and scatter, Q-Q and box plots. Null and non-finite values are ignored."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens import sqltext
from countylens.frames import create_small_df
from countylens.functions.normal import with_normal_quantile
from countylens.operators.ordering import with_row_number
from countylens.operators.quantiles import exact_quantiles

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

_BIN_SCHEMA = "bin INT, low DOUBLE, high DOUBLE, row_count BIGINT"
_BOX_SCHEMA = """n BIGINT, q1 DOUBLE, median DOUBLE, q3 DOUBLE, whisker_low DOUBLE, whisker_high DOUBLE,
                 outliers_low BIGINT, outliers_high BIGINT"""


class BoxPlot(NamedTuple):
    """A one-row box plot summary and the input rows outside Tukey's fences."""

    summary: DataFrame
    outliers: DataFrame


def _filter_finite(rows: DataFrame, value: str) -> DataFrame:
    return rows.filter(f"abs({sqltext.identifier(value)}) < double('inf')")


def _aggregate_bins(
    rows: DataFrame, value: str, bins: int, *aggregates: Column
) -> list[tuple]:
    """Return the bin number, edges, row count and ``aggregates`` of equal-width bins from the minimum to the maximum.

    The last bin includes its upper edge. A constant column is binned over its value plus or minus 0.5.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    if low is None:
        return []
    if low == high:
        low, high = low - 0.5, high + 0.5
    bucket_sql = f"width_bucket({sqltext.identifier(value)}, {sqltext.double(low)}, {sqltext.double(high)}, {bins})"
    binned = rows.groupBy(F.expr(f"least({bucket_sql}, {bins})")).agg(
        F.count("*"), *aggregates
    )
    stats_by_bin = {bin_id: stats for bin_id, *stats in binned.collect()}
    empty_stats = [0] + [None] * len(aggregates)
    edges = np.linspace(low, high, bins + 1)
    return [
        (
            bin_id,
            edges[bin_id - 1],
            edges[bin_id],
            *stats_by_bin.get(bin_id, empty_stats),
        )
        for bin_id in range(1, bins + 1)
    ]


def histogram(rows: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Return counts and densities for equal-width bins, including empty bins."""
    bin_stats = _aggregate_bins(_filter_finite(rows, value), value, bins)
    total = sum(count for *_, count in bin_stats)
    records = [
        (bin_id, low, high, count, count / (total * (high - low)))
        for bin_id, low, high, count in bin_stats
    ]
    return create_small_df(rows.sparkSession, records, f"{_BIN_SCHEMA}, density DOUBLE")


def binned_scatter(rows: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Summarize a scatter plot as the mean, standard deviation and range of ``y`` in equal-width bins of ``x``."""
    records = _aggregate_bins(
        _filter_finite(_filter_finite(rows, x), y),
        x,
        bins,
        F.avg(y),
        F.stddev_pop(y),
        F.min(y),
        F.max(y),
    )
    schema = (
        f"{_BIN_SCHEMA}, mean DOUBLE, std_dev DOUBLE, lowest DOUBLE, highest DOUBLE"
    )
    return create_small_df(rows.sparkSession, records, schema)


def normal_qq(rows: DataFrame, value: str) -> DataFrame:
    """Return each ranked value with its normal quantile and its fitted value on the least squares line.

    The plotting positions are Filliben's (1975) medians of the uniform order statistics.
    """
    ranked, count = with_row_number(_filter_finite(rows, value).select(value), [value])
    max_probability = 0.5 ** (1 / max(count, 1))
    probability = f"""CASE position WHEN {count} THEN {sqltext.double(max_probability)}
                                    WHEN 1 THEN {sqltext.double(1 - max_probability)}
                                    ELSE (position - 0.3175D) / {sqltext.double(count + 0.365)} END"""
    points = with_normal_quantile(ranked.select("position", value), F.expr(probability))
    slope, intercept = points.agg(
        F.regr_slope(value, "normal_quantile"),
        F.regr_intercept(value, "normal_quantile"),
    ).first()
    return points.withColumn(
        "line_value", F.col("normal_quantile") * F.lit(slope) + F.lit(intercept)
    )


def approximate_qq(rows: DataFrame, value: str, accuracy: int = 10_000) -> DataFrame:
    """Return percentiles 1 to 99 and their normal quantiles in one scan, with rank error at most ``1 / accuracy``."""
    quoted_col = sqltext.identifier(value)
    probabilities = sqltext.double_array(percent / 100 for percent in range(1, 100))
    percentiles = (
        _filter_finite(rows, value)
        .selectExpr(
            "count(*) AS n",
            f"percentile_approx({quoted_col}, {probabilities}, {accuracy}) AS found",
        )
        .selectExpr("n", f"posexplode(found) AS (place, {quoted_col})")
        .selectExpr("place + 1 AS percent", "n", quoted_col)
    )
    return with_normal_quantile(percentiles, F.expr("percent / 100")).select(
        "percent", "n", "normal_quantile", value
    )


def box_plot(rows: DataFrame, value: str, count: int | None = None) -> BoxPlot:
    """Compute exact quartiles, whiskers and outliers (Tukey 1977). Pass the finite value ``count`` to save a scan."""
    rows = _filter_finite(rows, value)
    count = rows.count() if count is None else count
    if count == 0:
        return BoxPlot(create_small_df(rows.sparkSession, [], _BOX_SCHEMA), rows)
    q1, median, q3 = exact_quantiles(rows, value, (0.25, 0.5, 0.75), count)
    quoted_col = sqltext.identifier(value)
    is_low = f"{quoted_col} < {sqltext.double(q1 - IQR_MULTIPLIER * (q3 - q1))}"
    is_high = f"{quoted_col} > {sqltext.double(q3 + IQR_MULTIPLIER * (q3 - q1))}"
    tail_stats = rows.selectExpr(
        f"min({quoted_col}) FILTER (WHERE NOT {is_low})",
        f"max({quoted_col}) FILTER (WHERE NOT {is_high})",
        f"count_if({is_low})",
        f"count_if({is_high})",
    ).first()
    summary = create_small_df(
        rows.sparkSession, [(count, q1, median, q3, *tail_stats)], _BOX_SCHEMA
    )
    return BoxPlot(summary, rows.filter(f"{is_low} OR {is_high}"))
