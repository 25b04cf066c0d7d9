"""Ordinary least squares (OLS) regression in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from countylens.regression.design import LABEL, Model
from countylens.regression.moments import (
    CONSTANT_TOLERANCE,
    Cell,
    centred_moments,
    collect_cells,
    cross_products,
    overall_mean,
    weighted_sums,
)
from countylens.sqltext import double, double_array

# A sum of squares is treated as zero below this fraction of the total it was derived from.
ZERO_TOLERANCE = 1e-12

# Below this fraction of SST, computing SSR by subtraction loses too much precision (catastrophic cancellation).
_CANCELLATION_TOLERANCE = 1e-6

# Residuals below this fraction of their operands' magnitude are treated as rounding error.
_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps


def generalized_inverse(
    gram: np.ndarray, diagonal: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return a generalized inverse of a Gram matrix and a basis of its null space.

    The mutually orthogonal terms indexed by ``diagonal`` are eliminated first, so only the small Schur
    complement is decomposed. Columns are scaled to unit norm so that their units do not affect the rank.
    """
    eliminated = np.array([i for i in diagonal if gram[i, i] > 0], dtype=int)
    remaining = np.setdiff1d(np.arange(len(gram)), eliminated)
    squared_norms = np.diag(gram)
    # Demean each remaining term within the groups defined by the eliminated terms.
    basis = np.zeros((len(gram), len(remaining)))
    basis[remaining, np.arange(len(remaining))] = 1.0
    basis[eliminated] = (
        -gram[np.ix_(eliminated, remaining)] / squared_norms[eliminated, None]
    )

    scale = np.sqrt(
        np.where(squared_norms[remaining] > 0, squared_norms[remaining], 1.0)
    )
    eigvals, eigvecs = np.linalg.eigh(gram[remaining] @ basis / np.outer(scale, scale))
    is_nonzero = eigvals > ZERO_TOLERANCE * len(eigvals)
    eigvecs = basis @ (eigvecs / scale[:, None])
    inverse = (eigvecs[:, is_nonzero] / eigvals[is_nonzero]) @ eigvecs[:, is_nonzero].T
    inverse[eliminated, eliminated] += 1 / squared_norms[eliminated]
    return inverse, eigvecs[:, ~is_nonzero]


class OlsFit:
    """A least squares fit of ``model`` to ``rows``, solved from per-cell centred moments.

    For numerical stability, the numeric terms and the label are *centred* by subtracting their ``means``.
    The ``to_terms`` matrix maps the results back to the original, uncentred terms.

    Attributes:
        terms, coef: The terms and their coefficients (the minimum-norm solution if terms are collinear).
        n, rank, df_resid: The row count, the rank of the design matrix, and the residual degrees of freedom.
        sst, ssr: The total sum of squares about the label mean, and the sum of squared residuals.
        null_space: An orthonormal basis of the design matrix's null space.
    """

    def __init__(self, rows: DataFrame, model: Model, cells: Sequence[Cell]):
        self.rows = rows
        self.model = model
        self.spark = rows.sparkSession
        self.design = model.design(
            {cell.levels[factor] for cell in cells} - {None}
            for factor in range(len(model.factors))
        )
        self.terms = self.design.terms
        self._numeric = slice(1, 1 + len(model.numeric))
        self.means = overall_mean(cells) if cells else np.zeros(len(model.numeric) + 1)

        products = self._centred_products(cells)
        self.centred_gram = products[:-1, :-1]
        xty = products[:-1, -1]
        self.centred_inverse, centred_null_space = generalized_inverse(
            self.centred_gram, self.design.diagonal
        )
        self.centred_coef = self.centred_inverse @ xty

        self.n = int(products[0, 0])
        self.rank = len(self.terms) - centred_null_space.shape[1]
        self.df_resid = self.n - self.rank
        self.sst = float(products[-1, -1])
        raw_ssr = self.sst - float(xty @ self.centred_coef)
        self.ssr = (
            raw_ssr
            if self.df_resid > 0 and raw_ssr > ZERO_TOLERANCE * self.sst
            else 0.0
        )

        # Uncentring only shifts the intercept; projecting out the null space then gives the minimum-norm solution.
        self._uncentre = np.eye(len(self.terms))
        self._uncentre[0, self._numeric] = -self.means[:-1]
        self.null_space = np.linalg.qr(self._uncentre @ centred_null_space)[0]
        self._least_norm = np.eye(len(self.terms)) - self.null_space @ self.null_space.T
        self.to_terms = self._least_norm @ self._uncentre
        self.coef = self.stated_coef(self.centred_coef)

    def _centred_products(self, cells: Sequence[Cell]) -> np.ndarray:
        """The summed products of the centred terms and label, with those of a constant column exactly zero."""
        products = cross_products(
            self.design, [cell.about(self.means) for cell in cells]
        )
        for position, mean in zip([*range(1, self._numeric.stop), -1], self.means):
            if (
                products[position, position]
                <= products[0, 0] * (CONSTANT_TOLERANCE * mean) ** 2
            ):
                products[position, :] = products[:, position] = 0.0
        return products

    def refine(self) -> None:
        """Refine a near-perfect fit by regressing its residuals on the terms. Requires one extra scan."""
        products = self.weighted_products(self.rows, "1D", self.residual_sql())[()]
        correction = self.centred_inverse @ products[:-1, -1]
        self.centred_coef = self.centred_coef + correction
        self.coef = self.stated_coef(self.centred_coef)
        raw_ssr = float(products[-1, -1] - correction @ products[:-1, -1])
        operand_sum_squares = (
            self.sst + self.n * self.means[-1] ** 2 + self.coef**2 @ np.diag(self.gram)
        )
        self.ssr = (
            raw_ssr if raw_ssr > _ROUNDING_TOLERANCE**2 * operand_sum_squares else 0.0
        )

    @property
    def full_rank(self) -> bool:
        """Whether the terms are linearly independent."""
        return self.rank == len(self.terms)

    @cached_property
    def gram(self) -> np.ndarray:
        """The Gram matrix X'X of the uncentred terms."""
        centring_matrix = np.linalg.inv(self._uncentre)
        return centring_matrix.T @ self.centred_gram @ centring_matrix

    @cached_property
    def inverse(self) -> np.ndarray:
        """The inverse of X'X."""
        return self.to_terms @ self.centred_inverse @ self.to_terms.T

    def stated_coef(self, centred_coef: np.ndarray) -> np.ndarray:
        """Convert centred coefficients to coefficients for the original, uncentred terms and label."""
        return self.to_terms @ centred_coef + self._least_norm[:, 0] * self.means[-1]

    def centred_sql(self) -> list[str]:
        """Return SQL expressions for the centred numeric terms, followed by the centred label."""
        return [
            f"({name} - {double(mean)})"
            for name, mean in zip([*self.model.numeric_columns, LABEL], self.means)
        ]

    def _combination(
        self, weights: np.ndarray, numeric_exprs: Sequence[str], start: int = 0
    ) -> str:
        """Return SQL for a linear combination of terms, skipping the intercept and numeric terms before ``start``."""
        parts = [
            f"{double(weight)} * {sql}"
            for weight, sql in zip(weights, ["1D", *numeric_exprs])
        ][start:]
        parts += [
            self.design.effect_sql(factor, weights)
            for factor in range(len(self.design.levels))
        ]
        return f"({' + '.join(parts)})"

    def prediction_sql(self) -> str:
        """Return SQL that predicts the label of any row prepared for the model. Unseen factor levels have no effect."""
        return self._combination(self.coef, self.model.numeric_columns)

    def residual_sql(self, centred_coef: np.ndarray | None = None) -> str:
        """Return SQL for a training row's residual, using ``centred_coef`` if given, else the fitted coefficients."""
        *numeric, label = self.centred_sql()
        return f"({label} - {self._combination(self.centred_coef if centred_coef is None else centred_coef, numeric)})"

    def leverage_sql(self) -> str:
        """Return SQL for a training row's leverage, x'(X'X)^-1 x, using only the upper triangle by symmetry."""
        upper = np.triu(2 * self.centred_inverse) - np.diag(
            np.diag(self.centred_inverse)
        )
        numeric = self.centred_sql()[:-1]
        parts = [
            f"{sql} * {self._combination(upper[i], numeric, i)}"
            for i, sql in enumerate(["1D", *numeric])
        ]
        design = self.design
        factor_positions = [list(positions.values()) for positions in design.positions]
        parts += [
            design.effect_sql(factor, np.diag(upper))
            for factor in range(len(factor_positions))
        ]
        for first, second in combinations(range(len(factor_positions)), 2):
            entries = np.pad(
                upper[np.ix_(factor_positions[first], factor_positions[second])], (1, 0)
            )
            index_sql = f"{design.code_sql(first)} * {entries.shape[1]} + {design.code_sql(second)}"
            parts.append(f"{double_array(entries.ravel())}[{index_sql}]")
        return f"({' + '.join(parts)})"

    def residuals(self, *columns: str, leverage: bool = False) -> DataFrame:
        """Return ``columns`` for each training row, plus ``fitted``, ``residual`` and optionally ``leverage``."""
        extra_exprs = [f"{self.leverage_sql()} AS leverage"] if leverage else []
        residual = self.residual_sql()
        return self.rows.selectExpr(
            *columns,
            f"{LABEL} - {residual} AS fitted",
            f"{residual} AS residual",
            *extra_exprs,
        )

    def weighted_products(
        self, rows: DataFrame, weight: str, label: str, by: Sequence[str] = ()
    ) -> dict[tuple, np.ndarray]:
        """Compute per-group weighted cross-products of the centred terms and a new ``label`` in one extra scan."""
        model = self.model
        weighted_df = rows.selectExpr(
            *by,
            *model.factor_columns,
            *(
                f"{sql} AS {name}"
                for name, sql in zip(model.numeric_columns, self.centred_sql())
            ),
            f"{label} AS {LABEL}",
            f"{weight} AS _weight",
        )
        cells = collect_cells(weighted_sums(weighted_df, model, by), model, by)
        groups = {cell.group for cell in cells}
        return {
            group: cross_products(
                self.design, (cell for cell in cells if cell.group == group)
            )
            for group in groups
        }


def fit_prepared_rows(rows: DataFrame, model: Model) -> OlsFit:
    """Fit ``model`` to rows that already have its columns."""
    fit = OlsFit(rows, model, collect_cells(centred_moments(rows, model), model))
    if fit.df_resid > 0 and fit.ssr < _CANCELLATION_TOLERANCE * fit.sst:
        fit.refine()
    return fit


def fit_ols(df: DataFrame, model: Model) -> OlsFit:
    """Fit ``model`` to the valid rows of ``df``."""
    return fit_prepared_rows(model.rows(df), model)
