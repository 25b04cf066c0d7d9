"""Geographic distribution of loans: county enrichment, lending rates and borrower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions.codes import state_code
from countylens.functions.names import identity_key
from countylens.operators.joins import join_lookup
from countylens.plans.counties import build_demographics, build_payroll
from countylens.plans.matching import (
    PLACE_COLUMNS,
    build_fips_lookup,
    join_fips_codes,
    match_loan_places,
    aggregate_by_place,
    state_names,
)
from countylens.sources.tables import Tables

# County bands by non-white population percentage, mapped to each band's exclusive upper bound.
DEMOGRAPHIC_BANDS = {"00-09%": 10, "10-24%": 25, "25-49%": 50, "50-100%": 101}

APPROVAL_WEEK = "date_sub(date_approved, weekday(date_approved)) AS week_start"

# 2^13 HyperLogLog registers give distinct counts a relative standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13


def loans_with_county(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each loan row with its state name, county FIPS code and area title (null when unmatched)."""
    tables = Tables(spark, source)
    loans = tables["loans"].select(
        "loan_number", "filename", *PLACE_COLUMNS, "current_approval_amount"
    )
    grouped_states = state_names(tables["state_crosswalk"]).groupBy("project_state")
    states = grouped_states.agg(F.expr("min(state_name) AS state_name"))
    counties = build_fips_lookup(tables).join(
        tables["area_titles"].select("area_fips", "area_title"), "area_fips", "left"
    )
    enriched_df = join_lookup(
        loans, match_loan_places(loans, counties), PLACE_COLUMNS, "left"
    ).join(states, "project_state", "left")
    return enriched_df.select(*loans.columns, "state_name", "area_fips", "area_title")


def county_lending_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each census county's lending rate across all name variants and rank it within its state."""
    tables = Tables(spark, source)

    def sum_by_county(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy("area_fips").agg(
            *(F.expr(f"sum({name}) AS {name}") for name in columns)
        )

    lending_df = sum_by_county(
        join_fips_codes(aggregate_by_place(tables["loans"]), tables),
        "row_count",
        "amount",
    )
    rank_expr = "rank() OVER (PARTITION BY left(area_fips, 2) ORDER BY wage_adjusted_amount DESC)"
    return (
        build_demographics(tables["census_estimates"])
        .join(lending_df, "area_fips", "left")
        .join(
            sum_by_county(build_payroll(tables["annual_wages"]), "total_annual_wages"),
            "area_fips",
            "left",
        )
        .fillna(0, ["row_count", "amount"])
        .selectExpr(
            "area_fips",
            "row_count",
            "amount",
            "total_annual_wages",
            "try_divide(amount, total_annual_wages) AS wage_adjusted_amount",
            "try_divide(amount, total_population) AS amount_per_resident",
        )
        .selectExpr(
            "*", f"IF(wage_adjusted_amount IS NULL, NULL, {rank_expr}) AS state_rank"
        )
    )


def lending_pace_by_makeup(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly loan approvals, with counties banded by non-white population share.

    Each band and week has the number of loan rows and the amount approved, plus the cumulative share of the
    band's loan rows approved by the end of that week.
    """
    tables = Tables(spark, source)
    when_clauses = " ".join(
        f"WHEN minority < {upper_bound} * total_population THEN '{band}'"
        for band, upper_bound in DEMOGRAPHIC_BANDS.items()
    )
    counties = (
        build_demographics(tables["census_estimates"])
        .filter("total_population > 0 AND white_population >= 0")
        .selectExpr("*", "100 * (total_population - white_population) AS minority")
        .selectExpr("area_fips", f"CASE {when_clauses} END AS minority_band")
    )
    weekly_df = aggregate_by_place(
        tables["loans"].filter("date_approved IS NOT NULL"), by=[APPROVAL_WEEK]
    )
    partition_clause = "PARTITION BY minority_band"
    cumulative_share_expr = f"sum(row_count) OVER ({partition_clause} ORDER BY week_start) / sum(row_count) OVER ({partition_clause})"
    return (
        join_fips_codes(weekly_df, tables)
        .join(counties, "area_fips")
        .groupBy("minority_band", "week_start")
        .agg(F.expr("sum(row_count) AS row_count"), F.expr("sum(amount) AS amount"))
        .selectExpr("*", f"{cumulative_share_expr} AS share_approved")
    )


def approx_county_borrowers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct borrowers (by name and address) per county, per state and overall.

    Loans are pre-aggregated into one HyperLogLog sketch per place, and the sketches are merged in a rollup.
    """
    tables = Tables(spark, source)
    sketches_df = (
        tables["loans"]
        .select(
            *PLACE_COLUMNS,
            identity_key("borrower_name").alias("name"),
            identity_key("borrower_address").alias("address"),
        )
        .selectExpr(
            *PLACE_COLUMNS,
            "IF(name = '' OR address = '', NULL, xxhash64(name, address)) AS borrower",
        )
        .groupBy(*PLACE_COLUMNS)
        .agg(
            F.expr("count(borrower) AS row_count"),
            F.expr(f"hll_sketch_agg(borrower, {_HLL_LG_CONFIG_K}) AS sketch"),
        )
        .filter("row_count > 0")
    )
    level_expr = "CASE WHEN area_fips IS NOT NULL THEN 'county' WHEN state_code IS NOT NULL THEN 'state' ELSE 'all' END"
    return (
        join_fips_codes(sketches_df, tables)
        .withColumn("state_code", state_code("area_fips"))
        .rollup("state_code", "area_fips")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS borrowers"),
        )
        .selectExpr(
            f"{level_expr} AS level",
            "coalesce(area_fips, state_code, 'ALL') AS area",
            "row_count",
            "borrowers",
        )
    )
