"""County attributes that do not depend on loan data: demographics, payroll, votes and urbanicity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens import sqltext
from countylens.functions.codes import (
    case_bucket,
    compose_fips,
    restore_code,
    splice_code,
    zero_pad_code,
)
from countylens.functions.numbers import ratio, sum_columns
from countylens.operators.pivot import pivot_sum
from countylens.sources.schemas import CENSUS_GROUPS
from countylens.sources.tables import Tables

# Census codes for the 2019 estimate and the all-ages total.
ESTIMATE_2019 = 12
ALL_AGES = 0

# The last pre-pandemic year, and the wage table's codes for private employers and the all-industries total.
BASE_YEAR = 2019
PRIVATE_OWNERSHIP_CODE = 5
ALL_INDUSTRIES = "10"

ELECTION_YEAR = 2016
PARTIES = ("REPUBLICAN", "DEMOCRAT", "OTHER")

# Rural-Urban Continuum Codes (RUCC) for each urbanicity label.
URBANICITY_CLASSES = {"urban": (1, 2, 3), "suburban": (4, 5, 6, 7), "rural": (8, 9)}


def census_fips_codes(census: DataFrame) -> DataFrame:
    """Return the distinct ``area_fips`` codes of the census counties."""
    return census.select(compose_fips("state", "county").alias("area_fips")).distinct()


def build_demographics(
    census: DataFrame, year_code: int = ESTIMATE_2019, age_group: int = ALL_AGES
) -> DataFrame:
    """Return each county's population, in total and by race and ethnicity."""
    return census.filter(f"year = {year_code} AND agegrp = {age_group}").select(
        compose_fips("state", "county").alias("area_fips"),
        F.expr("tot_pop AS total_population"),
        *(
            F.expr(f"{prefix}_male + {prefix}_female AS {group}_population")
            for prefix, group in CENSUS_GROUPS.items()
        ),
    )


def build_payroll(
    wages: DataFrame,
    year: int = BASE_YEAR,
    own_code: int = PRIVATE_OWNERSHIP_CODE,
    industry: str = ALL_INDUSTRIES,
) -> DataFrame:
    """Return each area's wages, job growth and wages per job. Growth is a fraction of the given year's employment."""
    predicate = f"year = {year} AND own_code = {own_code} AND industry_code = {sqltext.string(industry)}"
    return wages.filter(f"{predicate} AND total_annual_wages > 0").select(
        zero_pad_code("area_fips").alias("area_fips"),
        "total_annual_wages",
        ratio("oty_annual_avg_emplvl_chg", "annual_avg_emplvl").alias(
            "yoy_job_change_pct"
        ),
        ratio("total_annual_wages", "annual_avg_emplvl", digits=2).alias(
            "wages_per_job"
        ),
    )


def votes(
    elections: DataFrame, year: int = ELECTION_YEAR, splice_codes: bool = False
) -> DataFrame:
    """Return party vote totals per raw county code. ``total`` is null if any of the three party totals is null.

    ``splice_codes`` reproduces figures computed with spliced codes, which map short codes to the wrong FIPS code.
    """
    wide_df = pivot_sum(
        elections.filter(f"year = {year}"),
        ["county_fips", "year"],
        "party",
        "candidatevotes",
        PARTIES,
    )
    to_fips = splice_code if splice_codes else restore_code
    party_cols = [party.lower() for party in PARTIES]
    return wide_df.select(
        to_fips("county_fips").alias("area_fips"),
        "year",
        *party_cols,
        sum_columns(*party_cols).alias("total"),
    )


def urbanicity(rural_urban_codes: DataFrame) -> DataFrame:
    """Return each county's urbanicity label, or null if its RUCC code is unknown."""
    return rural_urban_codes.select(
        zero_pad_code("fips").alias("area_fips"),
        case_bucket("rucc_2013", URBANICITY_CLASSES).alias("urbanicity"),
    )


def build_county_profiles(
    tables: Tables, splice_codes: bool = False
) -> list[DataFrame]:
    """Return the demographics, payroll, votes and urbanicity DataFrames, in that order."""
    return [
        build_demographics(tables["census_estimates"]),
        build_payroll(tables["annual_wages"]),
        votes(tables["election_results"], splice_codes=splice_codes),
        urbanicity(tables["rural_urban_codes"]),
    ]
