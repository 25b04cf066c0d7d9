"""Model specifications, and the design matrix columns they expand to once the factor levels are known."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens import sqltext

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
LABEL = "_y"


@dataclass(frozen=True)
class Factor:
    """A categorical variable, dummy-coded with one term per level except ``base`` (by default the smallest)."""

    sql: str
    prefix: str = ""
    base: str | None = None


@dataclass(frozen=True)
class Model:
    """A label, named numeric terms and factors, all as SQL expressions. An intercept is always included."""

    label: str
    numeric: Mapping[str, str]
    factors: Sequence[Factor] = ()
    where: str = "true"

    @property
    def numeric_columns(self) -> list[str]:
        """The column names of the numeric terms in the output of ``rows``."""
        return [f"_x{i}" for i in range(len(self.numeric))]

    @property
    def factor_columns(self) -> list[str]:
        """The column names of the factors in the output of ``rows``."""
        return [f"_f{i}" for i in range(len(self.factors))]

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Add the label, numeric term and factor columns, plus a ``_usable`` flag.

        A row is usable if it satisfies ``where``, its label and numeric terms are finite, and its factors are not null.
        """
        numeric_exprs = dict(
            zip([LABEL, *self.numeric_columns], [self.label, *self.numeric.values()])
        )
        validity_checks = [f"abs({name}) < double('inf')" for name in numeric_exprs]
        validity_checks += [f"{name} IS NOT NULL" for name in self.factor_columns]
        return df.selectExpr(
            "*",
            *(f"double({sql}) AS {name}" for name, sql in numeric_exprs.items()),
            *(
                f"string({factor.sql}) AS {name}"
                for name, factor in zip(self.factor_columns, self.factors)
            ),
        ).selectExpr(
            "*", f"({self.where}) AND {' AND '.join(validity_checks)} AS _usable"
        )

    def rows(self, df: DataFrame) -> DataFrame:
        """Return the usable rows of ``df`` with the model's columns appended."""
        return self.evaluate(df).filter("_usable").drop("_usable")

    def design(self, levels: Iterable[Iterable[str]]) -> Design:
        """Build the design from the observed levels of each factor."""
        encoded_levels = []
        for factor, observed in zip(self.factors, levels, strict=True):
            observed = sorted(set(observed))
            encoded_levels.append(
                observed[1:]
                if factor.base is None
                else [level for level in observed if level != factor.base]
            )
        return Design(self, encoded_levels)


@dataclass(frozen=True)
class Design:
    """The ordered terms of a model: the intercept, the numeric terms, then each factor's indicators."""

    model: Model
    levels: Sequence[Sequence[str]]

    @cached_property
    def terms(self) -> list[str]:
        """The names of the terms."""
        terms = [INTERCEPT, *self.model.numeric]
        for factor, levels in zip(self.model.factors, self.levels):
            terms += [factor.prefix + level for level in levels]
        return terms

    @cached_property
    def positions(self) -> list[dict[str, int]]:
        """For each factor, a mapping from encoded level to term index."""
        start, positions = 1 + len(self.model.numeric), []
        for levels in self.levels:
            positions.append(
                {level: start + offset for offset, level in enumerate(levels)}
            )
            start += len(levels)
        return positions

    @cached_property
    def diagonal(self) -> list[int]:
        """The term indices of the factor with the most levels.

        Its indicators are mutually exclusive, so their block of the Gram matrix is diagonal.
        """
        return list(max(self.positions, key=len, default={}).values())

    def code_sql(self, factor_index: int) -> str:
        """Return SQL for the 1-based index of a row's level among a factor's encoded levels, or 0 if not encoded."""
        levels = ", ".join(map(sqltext.string, self.levels[factor_index]))
        return (
            f"int(array_position(array({levels}), {self.model.factor_columns[factor_index]}))"
            if levels
            else "0"
        )

    def effect_sql(self, factor_index: int, weights: Sequence[float]) -> str:
        """Return SQL that looks up a row's factor level in ``weights`` (one per term), or 0 if not encoded."""
        effects = [0.0, *(weights[i] for i in self.positions[factor_index].values())]
        return f"{sqltext.double_array(effects)}[{self.code_sql(factor_index)}]"

    def vector_sql(self, numeric_exprs: Sequence[str]) -> str:
        """Return SQL for an array of all term values, given SQL expressions for the numeric terms."""
        parts = [f"array({', '.join(['1D', *numeric_exprs])})"]
        for factor_index, levels in enumerate(self.levels):
            zeros = f"array_repeat(0D, {len(levels)})"
            start = f"{len(levels) + 2} - {self.code_sql(factor_index)}"
            parts.append(
                f"slice(concat({zeros}, array(1D), {zeros}), {start}, {len(levels)})"
            )
        return f"concat({', '.join(parts)})"


class DesignMatrix(NamedTuple):
    """Rows with a ``label`` and a ``features`` array, the feature names, and the number of unusable rows dropped."""

    rows: DataFrame
    terms: list[str]
    dropped: int


def build_design_matrix(
    df: DataFrame, model: Model, keep: Sequence[str] = ()
) -> DesignMatrix:
    """Build an explicit design matrix for other tools. One scan finds the levels and counts the unusable rows."""
    levels_sql = ", ".join(["string(NULL)", *model.factor_columns])
    level_counts_df = (
        model.evaluate(df)
        .selectExpr(
            f"posexplode(IF(_usable, array({levels_sql}), array('dropped'))) AS (factor, level)"
        )
        .filter("level IS NOT NULL")
        .groupBy("factor", "level")
        .count()
    )
    level_counts = level_counts_df.collect()
    design = model.design(
        [row.level for row in level_counts if row.factor == i + 1]
        for i in range(len(model.factors))
    )
    n_dropped = sum(row["count"] for row in level_counts if row.factor == 0)
    log.info(
        "The design has the terms %s; %d unusable rows were dropped",
        design.terms,
        n_dropped,
    )
    features = F.expr(design.vector_sql(model.numeric_columns))
    rows = model.rows(df).select(
        *keep,
        F.col(LABEL).alias("label"),
        features.alias(
            "features", metadata={"terms": design.terms, "dropped_rows": n_dropped}
        ),
    )
    return DesignMatrix(rows, design.terms, n_dropped)
