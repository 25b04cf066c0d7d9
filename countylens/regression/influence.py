"""Leave-one-group-out influence diagnostics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.regression.ols import ZERO_TOLERANCE, OlsFit


def group_influence(fit: OlsFit, group_col: str) -> DataFrame:
    """Return, per group and ``term``, the coefficient ``shift`` from dropping the group and its Cook's distance.

    One scan sums each group's cross products. Subtracting them from those of the full fit gives the exact
    leave-one-group-out estimate without refitting. Both measures are null if dropping the group makes the terms
    collinear. The result is empty unless the fit has full rank and more rows than terms.
    """
    n_terms = len(fit.terms)
    terms = fit.terms
    gram = fit.centred_gram
    to_terms = fit.to_terms
    is_defined = fit.full_rank and fit.df_resid > 0
    cooks_denominator = (
        n_terms * fit.ssr / fit.df_resid if is_defined and fit.ssr > 0 else np.nan
    )
    row_idx, col_idx = np.triu_indices(n_terms + 1)

    def compute_influence(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scale = np.sqrt(np.diag(gram))
        for batch in batches:
            sums = np.zeros((len(batch), n_terms + 1, n_terms + 1))
            sums[:, row_idx, col_idx] = sums[:, col_idx, row_idx] = (
                batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            )
            remaining_gram = (gram - sums[:, :-1, :-1]) / np.outer(scale, scale)
            solvable = (
                np.linalg.eigvalsh(remaining_gram)[:, 0] > ZERO_TOLERANCE * n_terms
            )
            shifts = np.full((len(batch), n_terms), np.nan)
            scores = sums[solvable, :-1, -1:] / scale[:, None]
            shifts[solvable] = (
                -np.linalg.solve(remaining_gram[solvable], scores)[..., 0] / scale
            )
            group_idx, term_idx = np.divmod(np.arange(len(batch) * n_terms), n_terms)
            yield pa.record_batch(
                {
                    group_col: batch[group_col].take(group_idx),
                    "term": pa.array(terms).take(term_idx),
                    "row_count": sums[group_idx, 0, 0].astype(np.int64),
                    "shift": pa.array((shifts @ to_terms.T).ravel(), from_pandas=True),
                    "cooks_distance": pa.array(
                        (shifts @ gram * shifts).sum(axis=1)[group_idx]
                        / cooks_denominator,
                        from_pandas=True,
                    ),
                }
            )

    vector_sql = f"concat({fit.design.vector_sql(fit.centred_sql()[:-1])}, array({fit.residual_sql()})) AS _vector"
    products_sql = ", ".join(
        f"sum(_vector[{i}] * _vector[{j}])" for i, j in zip(row_idx, col_idx)
    )
    rows = fit.rows.where(F.lit(is_defined)).selectExpr(group_col, vector_sql)
    schema = f"{group_col} {rows.dtypes[0][1]}, term STRING, row_count BIGINT, shift DOUBLE, cooks_distance DOUBLE"
    return (
        rows.groupBy(group_col)
        .agg(F.expr(f"array({products_sql}) AS sums"))
        .mapInArrow(compute_influence, schema)
    )
