"""Exploratory data analysis ahead of model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.functions.numbers import log_transform
from countylens.operators.completeness import check_complete
from countylens.operators.pivot import pivot_sum, unpivot_cells
from countylens.operators.relational import preview_rows
from countylens.plans.models import LOAN_AMOUNT_COLUMNS, county_features
from countylens.regression.correlation import correlation_matrix
from countylens.sources.tables import Tables
from countylens.workspace import Outputs

TARGET = "wage_adjusted_loan_amount"
LOG_TARGET = f"ln({TARGET})"


def prepare_regression_input(features: DataFrame) -> DataFrame:
    """Drop the two dollar-total columns that the target is derived from."""
    return features.drop("loan_amount", "total_annual_wages")


def completeness(features: DataFrame, strict: bool = False) -> DataFrame:
    """Report missing values per column of the regression input, including the log-transformed target."""
    return check_complete(
        prepare_regression_input(features),
        {"log_target": log_transform(TARGET)},
        strict,
    )


def feature_completeness(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Check each regression input column for missing values. With ``strict``, raise if any are found."""
    return completeness(county_features(spark, source), strict)


def feature_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the first five rows of the regression input, ordered by state, county and target."""
    return preview_rows(
        prepare_regression_input(county_features(spark, source)),
        ["state", "county", TARGET],
    )


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of the numeric county features, for use in a heatmap."""
    return correlation_matrix(prepare_regression_input(county_features(spark, source)))


def loan_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute correlations between loan measures, using pairwise-complete observations."""
    return correlation_matrix(
        Tables(spark, source)["loans"].select(
            "jobs_reported", "term_months", *LOAN_AMOUNT_COLUMNS
        )
    )


def pivot_party_votes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Pivot all election results to one column per party, write the wide table and return it unpivoted."""
    pivoted_df = pivot_sum(
        Tables(spark, source)["election_results"],
        ["year", "county_fips"],
        "party",
        "candidatevotes",
    )
    return unpivot_cells(
        Outputs(spark, "party_votes", output).write("votes_by_party", pivoted_df),
        "party",
        "votes",
    )
