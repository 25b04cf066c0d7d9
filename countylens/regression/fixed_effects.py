"""Two-way fixed effects regression for factors with too many levels to dummy-code.

By the Frisch-Waugh-Lovell theorem, the slopes can be estimated from the columns after partialling out both
sets of effects. The rows are scanned once and aggregated into one cell per pair of levels. The effects are then
removed from the cell means by block conjugate gradients (O'Leary 1980), with two grouped means per step.
These means are aggregated and joined back, so a large group's cells are never shuffled into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.operators.joins import join_lookup
from countylens.regression.design import LABEL, Model
from countylens.regression.ols import generalized_inverse
from countylens.sqltext import double
from countylens.workspace import checkpoint_with_metrics

# A column is treated as absorbed by the fixed effects if less than this fraction of its variance remains.
_ABSORPTION_TOLERANCE = 1e-10


class FixedEffectsFit(NamedTuple):
    """The coefficient of each numeric term (NaN if not identified) and the number of rows used."""

    coef: np.ndarray
    n: int


def fit_fixed_effects(
    df: DataFrame,
    model: Model,
    first_keys: Sequence[str],
    second_keys: Sequence[str],
    tolerance: float = 1e-8,
    max_steps: int = 1_000,
) -> FixedEffectsFit:
    """Fit the numeric terms of ``model`` with fixed effects for ``first_keys`` and for ``second_keys``.

    Converges when a step removes less than ``tolerance`` of the remaining variance in any linear combination
    of the columns.
    """
    n_cols = len(model.numeric) + 1
    residual_cols, previous_cols, proposed_cols = (
        [f"{prefix}{i}" for i in range(n_cols)]
        for prefix in ("left", "previous", "proposed")
    )
    direction_cols = [*previous_cols, *proposed_cols]
    cell_cols = [*first_keys, *second_keys, "n"]
    cells, metrics = _cell_means(
        model.rows(df),
        [*first_keys, *second_keys],
        [*model.numeric_columns, LABEL],
        residual_cols,
    )
    if metrics["n"] == 0:
        return FixedEffectsFit(np.full(n_cols - 1, np.nan), 0)
    within_scatter = np.reshape(metrics["within"], (n_cols, n_cols))
    total_ss = np.diag(within_scatter) + metrics["between"]
    scale = np.sqrt(np.where(total_ss > 0, total_ss, 1.0))

    cells = _demean(
        cells.selectExpr(
            *cell_cols, *residual_cols, *(f"0D AS {name}" for name in previous_cols)
        ),
        residual_cols,
        second_keys,
    )
    product_exprs = [
        f"sum(n * {min(a, b)} * {max(a, b)})"
        for a in residual_cols + direction_cols
        for b in residual_cols + direction_cols
    ]
    for _ in range(max_steps):
        cells = _demean(
            _with_group_means(cells, residual_cols, proposed_cols, first_keys),
            proposed_cols,
            second_keys,
        )
        cells, step_metrics = checkpoint_with_metrics(
            cells, products=f"array({', '.join(product_exprs)})"
        )
        products = np.reshape(step_metrics["products"], (3 * n_cols, 3 * n_cols))
        direction_gram = products[n_cols:, n_cols:]
        residual_products = products[n_cols:, :n_cols]

        step_weights = generalized_inverse(direction_gram)[0] @ residual_products
        reduction = residual_products.T @ step_weights / np.outer(scale, scale)
        scatter = (within_scatter + products[:n_cols, :n_cols]) / np.outer(
            scale, scale
        ) - reduction
        if (
            np.trace(np.linalg.solve(scatter + 1e-6 * np.eye(n_cols), reduction))
            <= tolerance
        ):
            return FixedEffectsFit(
                _solve_slopes(scatter) * scale[-1] / scale[:-1], metrics["n"]
            )
        step_exprs = [
            _linear_combination_sql(weights, direction_cols)
            for weights in step_weights.T
        ]
        cells = cells.selectExpr(
            *cell_cols,
            *(
                f"{name} - {step_expr} AS {name}"
                for name, step_expr in zip(residual_cols, step_exprs)
            ),
            *(
                f"{step_expr} AS {name}"
                for name, step_expr in zip(previous_cols, step_exprs)
            ),
        )
    raise RuntimeError(f"The fixed effects did not converge in {max_steps} steps")


def _cell_means(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], aliases: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Return each cell's row count and means, along with summary metrics.

    The metrics are the total row count ``n``, the ``within``-cell scatter matrix and the approximate
    ``between``-cell sums of squares. A small fraction of the squared mean is added to the latter, so that
    rounding noise in a constant column stays negligible.
    """
    covariances = [
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in columns for b in columns
    ]
    cells = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"array({', '.join(covariances)}) AS covariances"),
            *(
                F.expr(f"avg({column}) AS {alias}")
                for column, alias in zip(columns, aliases)
            ),
        )
    )
    within_sql = ", ".join(
        f"sum(n * covariances[{i}])" for i in range(len(covariances))
    )
    between_sql = ", ".join(
        f"sum(n) * (var_pop({alias}) + 1e-8 * pow(avg({alias}), 2))"
        for alias in aliases
    )
    return checkpoint_with_metrics(
        cells,
        n="coalesce(sum(n), 0)",
        within=f"array({within_sql})",
        between=f"array({between_sql})",
    )


def _with_group_means(
    cells: DataFrame,
    columns: Sequence[str],
    aliases: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    means = [
        F.expr(f"sum(n * {column}) / sum(n) AS {alias}")
        for column, alias in zip(columns, aliases)
    ]
    return join_lookup(cells, cells.groupBy(*keys).agg(*means), keys)


def _demean(cells: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    mean_cols = [f"mean_{column}" for column in columns]
    centred = {
        column: F.col(column) - F.col(mean_col)
        for column, mean_col in zip(columns, mean_cols)
    }
    return (
        _with_group_means(cells, columns, mean_cols, keys)
        .withColumns(centred)
        .drop(*mean_cols)
    )


def _linear_combination_sql(weights: np.ndarray, columns: Sequence[str]) -> str:
    return f"({' + '.join(f'{double(weight)} * {column}' for weight, column in zip(weights, columns))})"


def _solve_slopes(scatter: np.ndarray) -> np.ndarray:
    """Solve the scaled normal equations. Collinear terms get a NaN slope."""
    eigvals, eigvecs = np.linalg.eigh(scatter[:-1, :-1])
    nonzero = eigvals > _ABSORPTION_TOLERANCE
    slopes = (
        (eigvecs[:, nonzero] / eigvals[nonzero])
        @ eigvecs[:, nonzero].T
        @ scatter[:-1, -1]
    )
    return np.where(np.linalg.norm(eigvecs[:, ~nonzero], axis=1) > 1e-4, np.nan, slopes)
