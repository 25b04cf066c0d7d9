"""Huber robust regression, which bounds the influence of each residual on the coefficients."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from countylens.operators.quantiles import exact_quantiles
from countylens.regression.ols import OlsFit, generalized_inverse
from countylens.sqltext import double

# Huber's constant for 95% efficiency under normal errors, divided by the standard normal's median absolute deviation.
THRESHOLD_PER_MEDIAN = 1.345 / 0.6745


class HuberFit(NamedTuple):
    """The coefficients, and the absolute residual above which the loss is linear."""

    coef: np.ndarray
    threshold: float


class _LossState(NamedTuple):
    """The negative gradient of the loss and the inlier and outlier Gram matrices at given centred coefficients."""

    coef: np.ndarray
    downhill: np.ndarray
    inner_gram: np.ndarray
    outer_gram: np.ndarray


def _evaluate_loss(ols_fit: OlsFit, coef: np.ndarray, threshold: float) -> _LossState:
    """Compute the loss state in one scan. Outliers are downweighted to clip their residuals at the threshold."""
    rows = ols_fit.rows.selectExpr("*", f"{ols_fit.residual_sql(coef)} AS _residual")
    rows = rows.selectExpr("*", f"abs(_residual) <= {double(threshold)} AS _inner")
    weight = f"IF(_inner, 1D, {double(threshold)} / abs(_residual))"
    products = ols_fit.weighted_products(rows, weight, "_residual", by=["_inner"])
    inlier_sums, outlier_sums = (
        products.get((is_inlier,), np.zeros((len(coef) + 1,) * 2))
        for is_inlier in (True, False)
    )
    return _LossState(
        coef,
        (inlier_sums + outlier_sums)[:-1, -1],
        inlier_sums[:-1, :-1],
        outlier_sums[:-1, :-1],
    )


def fit_huber(
    ols_fit: OlsFit, tolerance: float = 1e-6, max_scans: int = 200
) -> HuberFit | None:
    """Minimise the Huber loss, with the threshold fixed by the median absolute residual of ``ols_fit``.

    The loss is piecewise quadratic, so Newton's method, whose Hessian depends only on the inliers,
    usually converges within four scans. A step that overshoots is damped by blending in the outliers, up to
    the iteratively reweighted least squares step, which never increases the loss. Returns None if the terms
    are collinear or at least half of the rows are fitted exactly.
    """
    if not ols_fit.full_rank or ols_fit.ssr == 0:
        return None
    abs_residuals = ols_fit.residuals().selectExpr("abs(residual) AS size")
    (median,) = exact_quantiles(abs_residuals, "size", [0.5], ols_fit.n)
    if median**2 <= 1e-24 * ols_fit.sst / ols_fit.n:
        return None
    threshold = THRESHOLD_PER_MEDIAN * median

    current = _evaluate_loss(ols_fit, ols_fit.centred_coef, threshold)
    damping = 1e-4
    for _ in range(max_scans):
        hessian = current.inner_gram + damping * current.outer_gram
        step = (
            generalized_inverse(hessian, ols_fit.design.diagonal)[0] @ current.downhill
        )
        coef = ols_fit.stated_coef(current.coef + step)
        if np.all(
            np.abs(ols_fit.to_terms @ step)
            <= tolerance * np.maximum(np.abs(coef), 0.1 * threshold)
        ):
            return HuberFit(coef, threshold)
        candidate = _evaluate_loss(ols_fit, current.coef + step, threshold)
        overshot = candidate.downhill @ step < -0.5 * (current.downhill @ step)
        if overshot and damping < 1:
            damping = min(1.0, damping * 100)
        else:
            current = candidate
            damping = max(1e-4, damping / 10)
    raise RuntimeError(f"Huber regression did not converge in {max_scans} scans")
