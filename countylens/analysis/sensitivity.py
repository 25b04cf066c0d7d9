"""Sensitivity of the robust county model to changes in input data and model specification."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens import sqltext
from countylens.analysis.county_models import ROBUST
from countylens.analysis.industry import sector_shares, collect_distinct_sectors
from countylens.frames import run_concurrently, create_small_df
from countylens.functions.numbers import finite_or_null, finite_sum
from countylens.ingest.current import RECENCY_ORDER
from countylens.operators.relational import deduplicate_by_key
from countylens.plans.counties import build_county_profiles
from countylens.plans.features import (
    build_county_lending,
    build_feature_table,
    join_features,
)
from countylens.plans.matching import PLACE_COLUMNS
from countylens.regression.covariance import clustered, hc3
from countylens.regression.design import Factor
from countylens.regression.inference import coefficient_table, fit_statistics
from countylens.regression.influence import group_influence
from countylens.regression.moments import centred_moments, collect_cells
from countylens.regression.ols import OlsFit, fit_ols
from countylens.sources.tables import Tables
from countylens.workspace import checkpoint


def industry_mix_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit the robust model with sector payroll shares as extra terms, using the first sector as the reference."""
    tables = Tables(spark, source)
    features = checkpoint(
        build_feature_table(tables, keep=["area_fips"]).join(
            sector_shares(tables), "area_fips", "left"
        )
    )
    sectors = collect_distinct_sectors(ROBUST.rows(features))[1:]
    sector_terms = {
        f"sector={sector}": f"coalesce(shares[{sqltext.string(sector)}], 0D)"
        for sector in sectors
    }
    fit = fit_ols(features, replace(ROBUST, numeric={**ROBUST.numeric, **sector_terms}))
    adj_r2 = finite_or_null(F.lit(fit_statistics(fit).adj_r2)).alias("adj_r2")
    return coefficient_table(fit, hc3(fit)).select(
        "term", "coef", "std_err", "z", adj_r2
    )


def county_model_state_effects(spark: SparkSession, source: str) -> DataFrame:
    """Fit the robust model with state fixed effects and standard errors clustered by state."""
    model = replace(ROBUST, factors=[*ROBUST.factors, Factor("state", prefix="state=")])
    fit = fit_ols(checkpoint(build_feature_table(Tables(spark, source))), model)
    covariance, num_states = clustered(fit, "state")
    return (
        coefficient_table(fit, covariance)
        .filter(
            f"{fit.full_rank and num_states > 1} AND term != 'intercept' AND term NOT LIKE 'state=%'"
        )
        .selectExpr("*", f"{fit.n}L AS n", f"{num_states}L AS states")
    )


def county_influence(spark: SparkSession, source: str) -> DataFrame:
    """Compute each county's leave-one-out influence on each coefficient of the robust model."""
    features = checkpoint(
        build_feature_table(Tables(spark, source), keep=["area_fips"])
    )
    return group_influence(fit_ols(features, ROBUST), "area_fips")


def _get_top_lenders(loans: DataFrame, limit: int) -> list[int]:
    loan_counts_df = (
        loans.filter("originating_lender_id IS NOT NULL")
        .groupBy("originating_lender_id")
        .count()
    )
    return [
        row[0]
        for row in loan_counts_df.orderBy(
            F.desc("count"), "originating_lender_id"
        ).take(limit)
    ]


def _build_leave_one_out_features(tables: Tables, lender_ids: list[int]) -> DataFrame:
    """Build features for every ``scenario`` in one loan scan: 0 keeps all lenders and i excludes the i-th lender."""
    lender_ids_sql = ", ".join(f"{lender_id}L" for lender_id in lender_ids)
    amount_col = "current_approval_amount"
    scenario_totals_df = (
        tables["loans"]
        .groupBy(
            *PLACE_COLUMNS,
            F.expr(
                f"coalesce(array_position(array({lender_ids_sql}), originating_lender_id), 0) AS lender"
            ),
        )
        .agg(finite_sum(amount_col).alias(amount_col))
        .selectExpr("*", f"explode(sequence(0, {len(lender_ids)})) AS scenario")
        .filter("scenario = 0 OR scenario != lender")
    )
    return join_features(
        build_county_lending(tables, scenario_totals_df, by=["scenario"]),
        build_county_profiles(tables),
        keep=["scenario"],
    )


def _compute_coefficient_shifts(
    full_fit: OlsFit, refits: Mapping[object, OlsFit], key_ddl: str
) -> DataFrame:
    """Return each refit's coefficients, HC3 errors and shift from ``full_fit``. ``key_ddl`` defines the key column."""
    full_coef = (
        dict(zip(full_fit.terms, full_fit.coef)) if full_fit.df_resid > 0 else {}
    )
    refits = {key: fit for key, fit in refits.items() if fit.df_resid > 0}
    rows = [
        (key, term, fit.n, coef, std_err, coef - full_coef.get(term, math.nan))
        for (key, fit), covariance in zip(
            refits.items(), run_concurrently(full_fit.spark, hc3, refits.values())
        )
        for term, coef, std_err in zip(fit.terms, fit.coef, covariance.std_err)
    ]
    return create_small_df(
        full_fit.spark,
        rows,
        f"{key_ddl}, term STRING, n BIGINT, coef DOUBLE, std_err DOUBLE, shift DOUBLE",
    )


def lender_sensitivity(spark: SparkSession, source: str, lenders: int = 5) -> DataFrame:
    """Refit the robust model excluding each of the largest lenders in turn and report the coefficient shifts."""
    tables = Tables(spark, source)
    top_lender_ids = _get_top_lenders(tables["loans"], lenders)
    features = checkpoint(
        ROBUST.rows(_build_leave_one_out_features(tables, top_lender_ids))
    )
    cells = collect_cells(
        centred_moments(features, ROBUST, ["scenario"]), ROBUST, ["scenario"]
    )
    full_fit, *refits = (
        OlsFit(
            features.filter(f"scenario = {scenario}"),
            ROBUST,
            [cell for cell in cells if cell.group == (scenario,)],
        )
        for scenario in range(len(top_lender_ids) + 1)
    )
    return _compute_coefficient_shifts(
        full_fit, dict(zip(top_lender_ids, refits)), "excluded_lender_id BIGINT"
    )


def data_handling_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Refit the robust model under three alternative preprocessing choices and report the coefficient shifts.

    ``each_loan_once`` deduplicates each loan to its latest row, ``pooled_spellings`` aggregates across county
    name variants, and ``spliced_election_codes`` builds election FIPS codes by splicing instead of padding.
    """
    tables = Tables(spark, source)
    amount_col = "current_approval_amount"
    county_keys = ["area_fips", "census_county_name", "state_name"]
    lending_df = checkpoint(build_county_lending(tables))
    profiles_df = build_county_profiles(tables)
    latest_loans_df = deduplicate_by_key(
        tables["loans"].select("loan_number", *RECENCY_ORDER, *PLACE_COLUMNS),
        ["loan_number"],
        RECENCY_ORDER,
    )
    scenarios = {
        "each_loan_once": join_features(
            build_county_lending(tables, latest_loans_df), profiles_df
        ),
        "pooled_spellings": join_features(
            lending_df.groupBy(*county_keys).agg(F.sum(amount_col).alias(amount_col)),
            profiles_df,
        ),
        "spliced_election_codes": join_features(
            lending_df, build_county_profiles(tables, splice_codes=True)
        ),
    }
    feature_dfs = [join_features(lending_df, profiles_df), *scenarios.values()]
    full_fit, *refits = run_concurrently(
        spark, lambda features: fit_ols(checkpoint(features), ROBUST), feature_dfs
    )
    return _compute_coefficient_shifts(
        full_fit, dict(zip(scenarios, refits)), "scenario STRING"
    )
