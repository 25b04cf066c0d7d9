"""Covariance estimators for fitted coefficients. An undefined covariance matrix is filled with NaN."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from countylens.regression.ols import OlsFit

# HC3 divides by one minus the leverage, so it is undefined for a row with a leverage of one.
_LEVERAGE_MARGIN = 1e-9


class Covariance(NamedTuple):
    """A covariance matrix, its estimator type, and the degrees of freedom for t tests (None for z tests)."""

    matrix: np.ndarray
    kind: str
    df: int | None = None

    @property
    def std_err(self) -> np.ndarray:
        """The standard error of each coefficient."""
        return np.sqrt(np.maximum(np.diag(self.matrix), 0.0))


def classical(fit: OlsFit) -> Covariance:
    """Estimate the covariance assuming independent, homoskedastic errors. Requires no additional scan."""
    variance = fit.ssr / fit.df_resid if fit.df_resid > 0 else np.nan
    return Covariance(fit.inverse * variance, "classical", fit.df_resid)


def _sandwich_covariance(fit: OlsFit, centred_meat: np.ndarray) -> np.ndarray:
    """Compute the sandwich covariance from the summed outer products of the scores.

    The scores of a perfect fit are only rounding error, so they are treated as zero.
    """
    bread = fit.to_terms @ fit.centred_inverse * (fit.ssr > 0)
    return bread @ centred_meat @ bread.T


def hc3(fit: OlsFit) -> Covariance:
    """Estimate the heteroskedasticity-robust HC3 covariance (MacKinnon and White 1985) in one additional scan."""
    scaled = fit.rows.selectExpr(
        "*", f"{fit.residual_sql()} AS _residual", f"1D - {fit.leverage_sql()} AS _room"
    )
    scaled = scaled.selectExpr(
        "*",
        f"IF(_room > {_LEVERAGE_MARGIN}D, _residual / _room, double('NaN')) AS _scaled",
    )
    products = fit.weighted_products(scaled, weight="_scaled * _scaled", label="0D")
    meat = products[()][:-1, :-1] if products else np.zeros_like(fit.centred_gram)
    return Covariance(_sandwich_covariance(fit, meat), "HC3")


def clustered(
    fit: OlsFit, cluster_col: str, size_col: str = "1D"
) -> tuple[Covariance, int]:
    """Return the cluster-robust covariance (Liang and Zeger 1986) and the number of clusters.

    Requires one additional scan. Each cluster's score is a sum, so a large cluster costs no more than a small one.
    For a fit to group means, ``size_col`` names the column holding each group's size.
    """
    terms_sql = fit.design.vector_sql(fit.centred_sql()[:-1])
    scores = (
        fit.rows.selectExpr(
            cluster_col,
            f"{size_col} * {fit.residual_sql()} AS _residual",
            f"{terms_sql} AS _terms",
        )
        .groupBy(cluster_col)
        .agg(
            *(
                F.expr(f"sum(_residual * _terms[{i}]) AS s{i}")
                for i in range(len(fit.terms))
            )
        )
    )
    score_cols = [f"s{i}" for i in range(len(fit.terms))]
    meat_rows = (
        scores.selectExpr(
            "*", f"posexplode(array({', '.join(score_cols)})) AS (_line, _score)"
        )
        .groupBy("_line")
        .agg(
            F.count("*"), *(F.expr(f"sum(_score * {column})") for column in score_cols)
        )
    )
    n_clusters = 0
    meat = np.zeros_like(fit.centred_gram)
    for row_index, n_clusters, *products in meat_rows.collect():
        meat[row_index] = products
    is_defined = n_clusters > 1 and fit.df_resid > 0
    correction = (
        n_clusters / (n_clusters - 1) * (fit.n - 1) / fit.df_resid
        if is_defined
        else np.nan
    )
    return (
        Covariance(correction * _sandwich_covariance(fit, meat), "clustered"),
        n_clusters,
    )
