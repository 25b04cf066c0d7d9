"""The seven county models, each computed directly from a source of bronze tables (see ``Tables``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.plans import counties
from countylens.plans.features import build_feature_table
from countylens.plans.matching import match_counties, aggregate_by_spelling
from countylens.sources.tables import Tables
from countylens.workspace import checkpoint

LOAN_AMOUNT_COLUMNS = (
    "initial_approval_amount",
    "current_approval_amount",
    "payroll_proceed",
    "forgiveness_amount",
)


def county_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Map each county spelling found on loans to its matching census county and FIPS code."""
    tables = Tables(spark, source)
    return match_counties(
        aggregate_by_spelling(tables["loans"], tables["state_crosswalk"]),
        tables["census_estimates"],
    )


def county_loan_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum approved, payroll and forgiven amounts per state and county spelling, without deduplicating loans."""
    tables = Tables(spark, source)
    return aggregate_by_spelling(
        tables["loans"], tables["state_crosswalk"], LOAN_AMOUNT_COLUMNS
    ).drop("match_keys")


def build_bridge_and_totals(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Build ``county_bridge`` and ``county_loan_totals`` from a single scan of the loans."""
    spellings = checkpoint(
        aggregate_by_spelling(
            tables["loans"], tables["state_crosswalk"], LOAN_AMOUNT_COLUMNS
        )
    )
    return match_counties(
        spellings.drop(*LOAN_AMOUNT_COLUMNS), tables["census_estimates"]
    ), spellings.drop("match_keys")


def county_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Return each county's 2019 population, in total and by race and ethnicity."""
    return counties.build_demographics(Tables(spark, source)["census_estimates"])


def county_wages(spark: SparkSession, source: str) -> DataFrame:
    """Return each area's 2019 private payroll, job growth and wages per job."""
    return counties.build_payroll(Tables(spark, source)["annual_wages"])


def county_votes(spark: SparkSession, source: str) -> DataFrame:
    """Return the 2016 election results as one row of party totals per county FIPS code."""
    return counties.votes(Tables(spark, source)["election_results"])


def county_urbanicity(spark: SparkSession, source: str) -> DataFrame:
    """Each county as urban, suburban or rural."""
    return counties.urbanicity(Tables(spark, source)["rural_urban_codes"])


def county_features(spark: SparkSession, source: str) -> DataFrame:
    """Return wage-adjusted lending per county, with population shares, vote, job growth and urbanicity."""
    return build_feature_table(Tables(spark, source))
