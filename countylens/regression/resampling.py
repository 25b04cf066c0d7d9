"""Cross-validation and bootstrap resampling. The number of scans is independent of the number of refits."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.frames import create_small_df
from countylens.regression.design import LABEL, Model
from countylens.regression.moments import (
    Cell,
    centred_moments,
    collect_cells,
    cross_products,
)
from countylens.regression.ols import OlsFit, generalized_inverse

_SMALL_COPY_COUNT = 32

# Sized so that the bootstrap weights for one block fit in the CPU cache.
_BLOCK_ROWS = 512


def cross_validate(df: DataFrame, model: Model, fold_expr: str) -> DataFrame:
    """Run k-fold cross-validation. ``fold_expr`` is a SQL expression for a row's fold ID, a small integer.

    The first scan aggregates the per-fold moments used for all training fits; the second scores all held-out folds.
    """
    rows = model.rows(df).selectExpr("*", f"int({fold_expr}) AS _fold")
    cells = collect_cells(centred_moments(rows, model, ["_fold"]), model, ["_fold"])
    folds = sorted({cell.group[0] for cell in cells} - {None})
    train_cells_by_fold = {
        fold: [cell for cell in cells if cell.group != (fold,)] for fold in folds
    }
    fits = {
        fold: OlsFit(rows, model, train_cells)
        for fold, train_cells in train_cells_by_fold.items()
        if train_cells
    }
    scores = []
    if fits:
        prediction_cases = " ".join(
            f"WHEN {fold} THEN {fit.prediction_sql()}" for fold, fit in fits.items()
        )
        metrics_df = (
            rows.filter("_fold IS NOT NULL")
            .selectExpr(
                "_fold", LABEL, f"{LABEL} - CASE _fold {prediction_cases} END AS error"
            )
            .groupBy("_fold")
            .agg(
                F.expr("count(*)"),
                F.expr("sqrt(avg(error * error))"),
                F.expr("avg(abs(error))"),
                F.expr(f"1 - try_divide(avg(error * error), var_pop({LABEL}))"),
            )
        )
        scores = [
            (fold, fits[fold].n, *metrics)
            for fold, *metrics in sorted(metrics_df.collect())
        ]
    schema = (
        "fold INT, n_train BIGINT, n_test BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE"
    )
    return create_small_df(df.sparkSession, scores, schema)


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _draw_bootstrap_weights(
    seeds: np.ndarray, copies: np.ndarray, resamples: int, poisson_table: np.ndarray
) -> np.ndarray:
    """Draw each row's weight in each resample from a Poisson distribution with mean ``copies``.

    The only source of randomness is the row's seed. Rows with a single copy, the common case, take their
    uniform values from a SplitMix64 sequence (Steele, Lea and Flood 2014) vectorized across all rows.
    """
    state = seeds[:, None] + np.arange(
        1, resamples // 4 + 2, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    weights = poisson_table.take(state.view(np.uint16)[:, :resamples]).astype(float)
    for row in np.flatnonzero(copies > 1):
        weights[row] = np.random.default_rng(seeds[row]).poisson(copies[row], resamples)
    return weights


def bootstrap_coefficients(
    fit: OlsFit, resamples: int = 200, seed: int = 0
) -> np.ndarray:
    """Refit the model on each bootstrap resample and return the coefficients with shape (resamples, terms).

    Uses the Poisson bootstrap (Chamandy et al. 2012): row weights are independent, so one scan covers
    all resamples. Weights are seeded by a row hash, making them deterministic across reruns, task retries
    and repartitioning. Duplicate rows are counted first to keep their weights independent: small groups
    get a distinct index per copy, and large groups are drawn as a single Poisson sum.
    """
    columns = ["1D", *fit.centred_sql()]
    factors = fit.model.factor_columns
    left, right = np.triu_indices(len(columns))
    key_columns = [LABEL, *fit.model.numeric_columns, *factors]

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum weighted cross-products per combination of factor levels, which avoids one-hot encoding."""
        sums = defaultdict(lambda: np.zeros((len(left), resamples)))
        poisson_table = _build_poisson_table()
        for batch in batches:
            batch = batch.sort_by("cell")
            run_ends = pc.run_end_encode(batch["cell"]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                for offset in range(start, end, _BLOCK_ROWS):
                    cell, *numeric_arrays = batch[
                        offset : min(offset + _BLOCK_ROWS, end)
                    ].columns
                    seeds, copies, *values = (
                        column.to_numpy() for column in numeric_arrays
                    )
                    design = np.array(values)
                    weights = _draw_bootstrap_weights(
                        seeds.view(np.uint64), copies, resamples, poisson_table
                    )
                    sums[cell[0].as_py()] += (design[left] * design[right]) @ weights
        for cell, total in sums.items():
            entries = {"entry": np.arange(total.size), "value": total.T.ravel()}
            yield pa.record_batch({"cell": pa.repeat(cell, total.size), **entries})

    totals = (
        fit.rows.groupBy(*key_columns)
        .count()
        .selectExpr(
            "*",
            f"explode(sequence(1L, IF(count > {_SMALL_COPY_COUNT}, 1L, count))) AS copy",
        )
        .selectExpr(
            f"to_json(array({', '.join(factors)})) AS cell",
            f"xxhash64({seed}L, copy, {', '.join(key_columns)}) AS seed",
            f"IF(count > {_SMALL_COPY_COUNT}, count, 1L) AS copies",
            *(f"{sql} AS c{i}" for i, sql in enumerate(columns)),
        )
        .mapInArrow(sum_cross_products, "cell STRING, entry BIGINT, value DOUBLE")
        .groupBy("cell", "entry")
        .agg(F.expr("sum(value) AS value"))
        .toArrow()
        .sort_by([("cell", "ascending"), ("entry", "ascending")])
    )
    levels = [tuple(json.loads(cell)) for cell in totals["cell"].unique().to_pylist()]
    products = np.zeros((len(levels), resamples, len(columns), len(columns)))
    upper_entries = (
        totals["value"].to_numpy().reshape(len(levels), resamples, len(left))
    )
    products[..., left, right] = products[..., right, left] = upper_entries

    # Solve for a correction to the full fit, so a level missing from a resample keeps its full-fit effect.
    def refit(cell_products: np.ndarray) -> np.ndarray:
        cells = (
            Cell((), cell, sums[0, 0], sums[0, 1:], sums[1:, 1:])
            for cell, sums in zip(levels, cell_products)
        )
        matrix = cross_products(fit.design, cells)
        gram, xty = matrix[:-1, :-1], matrix[:-1, -1]
        inverse, _ = generalized_inverse(gram, fit.design.diagonal)
        return fit.stated_coef(
            fit.centred_coef + inverse @ (xty - gram @ fit.centred_coef)
        )

    return np.array([refit(products[:, resample]) for resample in range(resamples)])
