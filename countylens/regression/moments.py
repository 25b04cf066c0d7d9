"""Sufficient statistics for fitting linear models.

Indicator columns are never materialized. Rows are grouped by factor level and only the numeric columns are
multiplied, so the cost per row does not depend on the number of levels, and the same scan discovers the levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.regression.design import LABEL, Design, Model

# A column is treated as constant if its spread is below this fraction of its mean, to allow for summation error.
CONSTANT_TOLERANCE = 1e-9

# With more numeric columns than this, one aggregate per pair would exceed Spark's codegen limits.
_MAX_PAIRED_COLUMNS = 4

_CENTRED_AGG_TEMPLATES = ("count(*)", "avg({0})", "covar_pop({0}, {1})")
_WEIGHTED_AGG_TEMPLATES = (
    "sum(_weight)",
    "sum(_weight * {0})",
    "sum(_weight * {0} * {1})",
)


@dataclass(frozen=True)
class Cell:
    """Aggregates of the numeric terms and the label for one ``group`` and one combination of factor ``levels``.

    With more than two factors, cells are formed for each pair of factors, and the other levels are None.
    Centred cells hold a count, means and covariances; weighted cells hold raw weighted sums.
    """

    group: tuple
    levels: tuple[str | None, ...]
    total: float
    first: np.ndarray
    second: np.ndarray

    def about(self, origin: np.ndarray) -> Cell:
        """Convert a centred cell to sums and cross products of deviations from ``origin``."""
        shift = self.first - origin
        return replace(
            self,
            first=self.total * shift,
            second=self.total * (self.second + np.outer(shift, shift)),
        )

    def products(self) -> np.ndarray:
        """Return the cross-product matrix of the columns, with an intercept column prepended."""
        return np.block([[self.total, self.first], [self.first[:, None], self.second]])


def _aggregate_cells(
    df: DataFrame, model: Model, by: Sequence[str], templates: tuple[str, str, str]
) -> DataFrame:
    total_sql, first_moment_template, second_moment_template = templates
    columns = [*model.numeric_columns, LABEL]
    use_pairwise_aggs = len(columns) <= _MAX_PAIRED_COLUMNS

    def moment_row_sql(left: str) -> str:
        pair_exprs = (
            second_moment_template.format(*sorted((left, right))) for right in columns
        )
        return f"array({first_moment_template.format(left)}, {', '.join(pair_exprs)})"

    if use_pairwise_aggs:
        base_keys, agg_exprs = list(by), [
            "0 AS _line",
            f"array({', '.join(map(moment_row_sql, columns))}) AS _lines",
        ]
    else:
        df = df.selectExpr(
            "*", f"posexplode(array({', '.join(columns)})) AS (_line, _value)"
        )
        base_keys, agg_exprs = [*by, "_line"], [
            f"array({moment_row_sql('_value')}) AS _lines"
        ]
    factors = model.factor_columns
    if len(factors) <= 2:
        grouped = df.groupBy(*base_keys, *factors)
    else:
        grouped = df.groupingSets(
            [[*base_keys, *pair] for pair in combinations(factors, 2)],
            *base_keys,
            *factors,
        )
    return grouped.agg(F.expr(f"{total_sql} AS _total"), *map(F.expr, agg_exprs))


def centred_moments(df: DataFrame, model: Model, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, means and covariances per cell of ``model.rows``. Also valid as a streaming aggregation."""
    return _aggregate_cells(df, model, by, _CENTRED_AGG_TEMPLATES)


def weighted_sums(df: DataFrame, model: Model, by: Sequence[str] = ()) -> DataFrame:
    """Compute sums and cross products per cell of ``model.rows``, weighted by the ``_weight`` column."""
    return _aggregate_cells(df, model, by, _WEIGHTED_AGG_TEMPLATES)


def collect_cells(
    aggregated: DataFrame, model: Model, by: Sequence[str] = ()
) -> list[Cell]:
    """Collect the output of ``centred_moments`` or ``weighted_sums``, in an order independent of partitioning.

    The number of cells per group is bounded by the number of term pairs, regardless of the row count.
    """
    totals, moment_rows = {}, {}
    for row in aggregated.collect():
        if row["_total"]:
            key = tuple(row[name] for name in by), tuple(
                row[name] for name in model.factor_columns
            )
            totals[key] = row["_total"]
            moment_rows.setdefault(key, {}).update(
                enumerate(row["_lines"], start=row["_line"])
            )
    cells = []
    for key in sorted(moment_rows, key=repr):
        matrix = np.array(
            [values for _, values in sorted(moment_rows[key].items())], dtype=float
        )
        cells.append(Cell(*key, totals[key], matrix[:, 0], matrix[:, 1:]))
    return cells


def _group_by_factor_pair(cells: Iterable[Cell]) -> list[list[Cell]]:
    """Group cells by factor pair (grouping set). Each grouping set covers every row exactly once."""
    grouping_sets: dict[tuple[bool, ...], list[Cell]] = {}
    for cell in cells:
        grouping_sets.setdefault(
            tuple(level is None for level in cell.levels), []
        ).append(cell)
    return list(grouping_sets.values())


def overall_mean(cells: Sequence[Cell]) -> np.ndarray:
    """Return the count-weighted means of the numeric terms and the label across centred cells."""
    return np.average(
        [cell.first for cell in cells], axis=0, weights=[cell.total for cell in cells]
    )


def cross_products(design: Design, cells: Iterable[Cell]) -> np.ndarray:
    """Assemble per-cell sums into the cross-product matrix of all terms, with the label last."""
    size = len(design.terms) + 1
    n_numeric = len(design.model.numeric)
    shared_idx = list(range(n_numeric + 1))
    result = np.zeros((size, size))
    for grouping_set in _group_by_factor_pair(cells):
        sums = np.zeros((size, size))
        filled_mask = np.zeros((size, size), dtype=bool)
        for cell in grouping_set:
            indicator_idx = [
                positions[level]
                for positions, level in zip(design.positions, cell.levels)
                if level in positions
            ]
            source_idx = [*shared_idx, *[0] * len(indicator_idx), n_numeric + 1]
            target_idx = np.ix_(*[[*shared_idx, *indicator_idx, size - 1]] * 2)
            sums[target_idx] += cell.products()[np.ix_(source_idx, source_idx)]
            filled_mask[target_idx] = True
        result[filled_mask] = sums[filled_mask]
    return result
