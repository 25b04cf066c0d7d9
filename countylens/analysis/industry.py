"""County industry mix and lending relative to industry payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions.codes import state_code, zero_pad_code
from countylens.plans.counties import (
    ALL_INDUSTRIES,
    BASE_YEAR,
    PRIVATE_OWNERSHIP_CODE,
    census_fips_codes,
)
from countylens.plans.matching import join_fips_codes, aggregate_by_place
from countylens.sources.tables import Tables

IS_SECTOR = rf"industry_code RLIKE r'\A[0-9]{{2}}(-[0-9]{{2}})?\z' AND industry_code != '{ALL_INDUSTRIES}'"
HAS_DETAILED_INDUSTRY = r"naics_code RLIKE r'\A[0-9]{6}\z'"
INDUSTRY_PREFIX = r"IF(naics_code RLIKE r'\A[0-9]{2}', left(naics_code, 2), NULL)"

# Disclosure code that marks wage rows with suppressed values.
WITHHELD_CODE = "N"


def sector_payroll(tables: Tables) -> DataFrame:
    """Aggregate base-year private ``wages``, ``jobs`` and ``workplaces`` by county and sector."""
    return (
        tables["annual_wages"]
        .filter(
            f"year = {BASE_YEAR} AND own_code = {PRIVATE_OWNERSHIP_CODE} AND total_annual_wages > 0 AND {IS_SECTOR}"
        )
        .groupBy(
            zero_pad_code("area_fips").alias("area_fips"),
            F.expr("industry_code AS sector"),
        )
        .agg(
            F.expr("sum(total_annual_wages) AS wages"),
            F.expr("sum(annual_avg_emplvl) AS jobs"),
            F.expr("sum(annual_avg_estabs) AS workplaces"),
        )
        .join(census_fips_codes(tables["census_estimates"]), "area_fips", "left_semi")
    )


def explode_sector_prefixes(sectors: DataFrame) -> DataFrame:
    """Explode each sector into one row per two-digit NAICS ``prefix``, e.g. 31-33 into 31, 32 and 33."""
    prefixes_expr = "IF(left(sector, 2) <= right(sector, 2), sequence(int(left(sector, 2)), int(right(sector, 2))), NULL)"
    exploded_df = sectors.selectExpr("*", f"explode_outer({prefixes_expr}) AS prefix")
    return exploded_df.withColumn("prefix", zero_pad_code("prefix", 2))


def sector_shares(tables: Tables) -> DataFrame:
    """Return each county's ``top_sector`` and a ``shares`` map from sector to share of payroll."""
    return (
        sector_payroll(tables)
        .groupBy("area_fips")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(sector, wages))) AS by_sector"
            ),
            F.expr("sum(wages) AS total"),
            F.expr("min(struct(-wages, sector)).sector AS top_sector"),
        )
        .selectExpr(
            "area_fips",
            "top_sector",
            "transform_values(by_sector, (sector, paid) -> paid / total) AS shares",
        )
    )


def collect_distinct_sectors(counties: DataFrame) -> list[str]:
    """Return the sorted distinct keys of ``shares``. Safe to collect, as the sector code format bounds cardinality."""
    return sorted(
        row[0]
        for row in counties.selectExpr("explode(map_keys(shares))").distinct().collect()
    )


def county_industry_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each sector's share of county private payroll and its location quotient against the national share.

    Window partitions stay small at any scale because county and sector codes have bounded cardinality.
    """
    payroll_df = sector_payroll(Tables(spark, source)).select(
        "area_fips", "sector", "wages"
    )
    national_wages = payroll_df.selectExpr("sum(double(wages))").scalar()
    shares_df = payroll_df.selectExpr(
        "*", "wages / sum(double(wages)) OVER (PARTITION BY area_fips) AS share"
    )
    return shares_df.withColumn(
        "location_quotient",
        F.expr("share / sum(double(wages)) OVER (PARTITION BY sector)")
        * national_wages,
    )


def sector_lending(spark: SparkSession, source: str) -> DataFrame:
    """Compute wage-adjusted lending by state and sector, with subtotals and a grand total labelled ``ALL``."""
    tables = Tables(spark, source)
    lending_df = join_fips_codes(
        aggregate_by_place(tables["loans"], by=[f"{INDUSTRY_PREFIX} AS prefix"]), tables
    )
    sum_aggs = [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("coalesce(sum(amount), 0) AS amount"),
    ]
    return (
        explode_sector_prefixes(sector_payroll(tables))
        .join(lending_df, ["area_fips", "prefix"], "left")
        .groupBy("area_fips", "sector", "wages")
        .agg(*sum_aggs)
        .withColumn("state_code", state_code("area_fips"))
        .cube("state_code", "sector")
        .agg(*sum_aggs, F.expr("sum(wages) AS wages"))
        .fillna("ALL", ["state_code", "sector"])
        .selectExpr("*", "amount / wages AS wage_adjusted_amount")
    )


def county_industry_lending(spark: SparkSession, source: str) -> DataFrame:
    """Compare loan amounts and claimed jobs with recorded payroll and jobs, by county and six-digit NAICS code."""
    tables = Tables(spark, source)
    join_keys = ["area_fips", "naics_code"]
    place_totals_df = aggregate_by_place(
        tables["loans"], by=["naics_code"], also=["sum(jobs_reported) AS jobs_claimed"]
    )
    lending_df = (
        join_fips_codes(place_totals_df.filter(HAS_DETAILED_INDUSTRY), tables)
        .groupBy(*join_keys)
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("row_count", "amount", "jobs_claimed")
            )
        )
    )
    payroll_df = (
        tables["annual_wages"]
        .filter(
            f"own_code = {PRIVATE_OWNERSHIP_CODE} AND year IN (2019, 2020) AND NOT disclosure_code <=> '{WITHHELD_CODE}'"
        )
        .groupBy(
            zero_pad_code("area_fips").alias("area_fips"),
            F.expr("industry_code AS naics_code"),
        )
        .agg(
            F.expr("sum(total_annual_wages) FILTER (WHERE year = 2019) AS wages_2019"),
            F.expr("sum(annual_avg_emplvl) FILTER (WHERE year = 2019) AS jobs_2019"),
            F.expr("sum(annual_avg_emplvl) FILTER (WHERE year = 2020) AS jobs_2020"),
        )
    )
    return lending_df.join(payroll_df, join_keys, "left").selectExpr(
        "*",
        "try_divide(amount, wages_2019) AS wage_adjusted_amount",
        "try_divide(jobs_claimed, jobs_2019) AS claim_ratio",
        "try_divide(jobs_2020 - jobs_2019, jobs_2019) AS job_change",
    )
