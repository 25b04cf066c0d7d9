"""The county feature table: lending relative to payroll, with candidate explanatory variables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from countylens.plans.counties import build_county_profiles
from countylens.plans.matching import match_counties, aggregate_by_spelling
from countylens.sources.tables import Tables

# Defined as SQL expressions so the published views and the DataFrame below share the same definitions.
FEATURE_COLUMNS = (
    "census_county_name AS county",
    "state_name AS state",
    "urbanicity",
    "current_approval_amount AS loan_amount",
    "total_annual_wages",
    "yoy_job_change_pct",
    "try_divide(current_approval_amount, total_annual_wages) AS wage_adjusted_loan_amount",
    "try_divide(white_population, total_population) AS white_pop_share",
    "try_divide(black_population, total_population) AS black_pop_share",
    "try_divide(asian_population, total_population) AS asian_pop_share",
    "try_divide(native_american_population + native_hawaiian_pacific_islander_population, total_population)"
    " AS native_pop_share",
    "try_divide(hispanic_population, total_population) AS hispanic_share",
    "try_divide(republican, total) AS republican_share",
)


def join_conformed(dfs: Iterable[DataFrame], join_key: str = "area_fips") -> DataFrame:
    """Inner-join DataFrames on ``join_key``. Keys missing from any input are dropped, and duplicate keys fan out."""
    return reduce(lambda left, right: left.join(right, join_key), dfs)


def build_county_lending(
    tables: Tables, loans: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Sum approved loan amounts by state and county name spelling, joined to each matching census county.

    ``loans`` overrides the source loans table, and ``by`` lists additional grouping columns.
    """
    loans = tables["loans"] if loans is None else loans
    totals = aggregate_by_spelling(
        loans, tables["state_crosswalk"], ["current_approval_amount"], by
    )
    return match_counties(totals, tables["census_estimates"])


def join_features(
    lending: DataFrame, profiles: Iterable[DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Join the outputs of ``build_county_lending`` and ``build_county_profiles`` and select the feature columns.

    ``keep`` lists additional columns to include, such as ``area_fips``.
    """
    return join_conformed([lending, *profiles]).selectExpr(*keep, *FEATURE_COLUMNS)


def build_feature_table(tables: Tables, keep: Sequence[str] = ()) -> DataFrame:
    """Build the feature table with a single scan of the loans. A county gets one row per spelling of its name."""
    return join_features(
        build_county_lending(tables), build_county_profiles(tables), keep
    )


def feature_view_sql(lending_source: str, profile_tables: Iterable[str]) -> str:
    """Return the feature query over stored tables.

    ``lending_source`` is a FROM clause equivalent to the output of ``build_county_lending``.
    """
    joins = " ".join(f"JOIN {table} USING (area_fips)" for table in profile_tables)
    return f"SELECT {', '.join(FEATURE_COLUMNS)} FROM {lending_source} {joins}"
