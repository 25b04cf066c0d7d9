"""Coefficient tables, joint tests and goodness-of-fit statistics. None of them rescans the data.

Results are named tuples with NaN for undefined values; ``frames.records_to_df`` converts them to a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from countylens.frames import create_small_df
from countylens.regression import tails
from countylens.regression.covariance import Covariance
from countylens.regression.ols import OlsFit, generalized_inverse


class FitStatistics(NamedTuple):
    """Goodness-of-fit statistics, assuming normal errors, and the condition number of the design."""

    n: int
    df_model: int
    df_resid: int
    r2: float
    adj_r2: float
    log_likelihood: float
    aic: float
    bic: float
    condition_number: float


class WaldTest(NamedTuple):
    """The result of testing that several coefficients are jointly zero."""

    f_stat: float
    df_num: int
    df_den: int
    p: float


class Inflation(NamedTuple):
    """The variance inflation factor (VIF) of a term."""

    term: str
    vif: float


def coefficient_table(
    fit: OlsFit, covariance: Covariance, confidence: float = 0.95
) -> DataFrame:
    """Return each term's coefficient, standard error, test statistic, two-sided p-value and confidence interval.

    The statistic is ``t`` for the classical covariance and ``z`` otherwise. The result is empty if the fit
    has no residual degrees of freedom.
    """
    spark, dof, rows = fit.spark, covariance.df, []
    if fit.df_resid > 0:
        critical_value = tails.critical_value(spark, confidence, dof)
        for term, coef, std_err in zip(fit.terms, fit.coef, covariance.std_err):
            statistic = coef / std_err if std_err > 0 else math.nan
            p = (
                tails.normal_two_sided_p_value(statistic)
                if dof is None
                else tails.t_two_sided_p_value(spark, statistic, dof)
            )
            rows.append(
                (
                    term,
                    coef,
                    std_err,
                    statistic,
                    p,
                    coef - critical_value * std_err,
                    coef + critical_value * std_err,
                )
            )
    stat_col = "z" if dof is None else "t"
    schema = f"term STRING, coef DOUBLE, std_err DOUBLE, {stat_col} DOUBLE, p DOUBLE, ci_low DOUBLE, ci_high DOUBLE"
    return create_small_df(spark, rows, schema)


def r_squared(fit: OlsFit) -> float:
    """Return the fraction of the label's variance explained by the fit."""
    return 1 - fit.ssr / fit.sst if fit.sst > 0 else math.nan


def condition_number(fit: OlsFit) -> float:
    """Return the square root of the ratio of the largest to the smallest eigenvalue of the uncentred, unscaled X'X."""
    if not fit.full_rank:
        return math.nan
    return math.sqrt(
        np.linalg.eigvalsh(fit.gram)[-1] * np.linalg.eigvalsh(fit.inverse)[-1]
    )


def fit_statistics(fit: OlsFit) -> FitStatistics:
    """Compute the model-level statistics of a regression summary."""
    n, k, r2 = fit.n, fit.rank, r_squared(fit)
    log_likelihood = (
        -n / 2 * (math.log(2 * math.pi * fit.ssr / n) + 1) if fit.ssr > 0 else math.nan
    )
    return FitStatistics(
        n=n,
        df_model=k - 1,
        df_resid=fit.df_resid,
        r2=r2,
        adj_r2=1 - (1 - r2) * (n - 1) / fit.df_resid if fit.df_resid > 0 else math.nan,
        log_likelihood=log_likelihood,
        aic=2 * k - 2 * log_likelihood,
        bic=k * math.log(max(n, 1)) - 2 * log_likelihood,
        condition_number=condition_number(fit),
    )


def wald_test(
    fit: OlsFit, covariance: Covariance, positions: Sequence[int] | None = None
) -> WaldTest:
    """Test that the coefficients at ``positions`` (by default all but the intercept) are jointly zero."""
    indices = list(range(1, len(fit.terms)) if positions is None else positions)
    df_den = fit.n - len(fit.terms)
    statistic = math.nan
    cov_block = covariance.matrix[np.ix_(indices, indices)]
    if indices and fit.full_rank and np.isfinite(cov_block).all():
        precision, null_space = generalized_inverse(cov_block)
        if not null_space.size:
            statistic = float(fit.coef[indices] @ precision @ fit.coef[indices]) / len(
                indices
            )
    return WaldTest(
        statistic,
        len(indices),
        df_den,
        tails.f_sf(fit.spark, statistic, len(indices), df_den),
    )


def variance_inflation(fit: OlsFit) -> list[Inflation]:
    """Compute each term's variance inflation factor from the inverse of X'X. Collinear terms get NaN.

    The VIF is 1 / (1 - R^2) from regressing the term on all others. R^2 is centred, except for the intercept.
    """
    if fit.n == 0:
        return []
    sum_squares = np.diag(fit.centred_gram) - fit.centred_gram[0] ** 2 / fit.n
    sum_squares[0] = fit.n
    column_norms = np.sqrt(np.where(np.diag(fit.gram) > 0, np.diag(fit.gram), 1.0))
    is_collinear = (
        np.linalg.norm(np.linalg.qr(fit.null_space * column_norms[:, None])[0], axis=1)
        > 1e-7
    )
    vifs = np.where(
        is_collinear, np.nan, np.maximum(np.diag(fit.inverse) * sum_squares, 1.0)
    )
    return [Inflation(term, float(vif)) for term, vif in zip(fit.terms, vifs)]
