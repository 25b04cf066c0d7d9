"""Tail probabilities of test statistics, computed with the Commons Math library bundled with Spark.

A NaN statistic yields a NaN probability.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import SparkSession

# Above this many residual degrees of freedom, the limiting distribution is more accurate in double precision.
_MAX_DEGREES_OF_FREEDOM = 10**10


def _commons_math(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.commons.math3.{class_name}")


def normal_two_sided_p_value(z: float) -> float:
    """Return P(|Z| > |z|) for the standard normal distribution."""
    return math.erfc(abs(z) / math.sqrt(2))


def chi_squared_sf(spark: SparkSession, statistic: float, df: int) -> float:
    """Return the chi-squared survival function, P(X > statistic)."""
    if not math.isfinite(statistic):
        return math.nan
    return _commons_math(spark, "special.Gamma").regularizedGammaQ(
        df / 2, float(statistic) / 2
    )


def f_sf(spark: SparkSession, statistic: float, df_num: int, df_den: int) -> float:
    """Return the F-distribution survival function, P(F > statistic)."""
    if not math.isfinite(statistic) or df_den > _MAX_DEGREES_OF_FREEDOM:
        return chi_squared_sf(spark, statistic * df_num, df_num)
    x = df_den / (df_den + df_num * float(statistic))
    return _commons_math(spark, "special.Beta").regularizedBeta(
        x, df_den / 2, df_num / 2
    )


def t_two_sided_p_value(spark: SparkSession, t: float, df: int) -> float:
    """Return P(|T| > |t|) for Student's t-distribution."""
    return f_sf(spark, t * t, 1, df)


def critical_value(
    spark: SparkSession, confidence: float, df: int | None = None
) -> float:
    """Return the two-sided critical value: Student's t if ``df`` is given, otherwise standard normal."""
    upper_prob = (1 + confidence) / 2
    z = NormalDist().inv_cdf(upper_prob)
    if df is None:
        return z
    if df > 10_000:
        # Fisher's expansion in 1 / df (Abramowitz and Stegun 26.7.5).
        return z + (z**3 + z) / (4 * df) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * df**2)
    return _commons_math(spark, "distribution.TDistribution")(
        float(df), 1e-13
    ).inverseCumulativeProbability(upper_prob)
