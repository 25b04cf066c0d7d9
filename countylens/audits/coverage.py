"""Report where the inner joins that build the feature table silently drop or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.frames import create_small_df
from countylens.functions.codes import restore_code, splice_code
from countylens.operators.relational import union_batches
from countylens.plans import matching
from countylens.plans.counties import census_fips_codes, build_county_profiles
from countylens.plans.features import join_conformed
from countylens.plans.matching import MATCH_KEY, PLACE_COLUMNS, TERRITORIES
from countylens.plans.models import county_bridge
from countylens.sources.tables import Tables

# Possible outcomes for a loan row, evaluated in order. The first matching condition applies.
OUTCOMES = {
    "unknown_state": "known_state IS NULL",
    "no_county": "project_county_name IS NULL",
    "territory": f"project_state IN {TERRITORIES}",
    "unmatched_name": "has_all_sources IS NULL",
    "missing_source": "NOT has_all_sources",
    "in_features": "has_all_sources",
}


def get_known_states(states: DataFrame) -> DataFrame:
    """Return the distinct state codes with a ``known_state`` flag."""
    return (
        matching.state_names(states)
        .selectExpr("project_state", "true AS known_state")
        .distinct()
    )


def unmatched_county_names(spark: SparkSession, source: str) -> DataFrame:
    """Return county names with no census match, with their loan amounts and the closest name in the same state.

    Each state's census names (a few hundred at most) are collected into an array and searched by edit distance.
    """
    tables = Tables(spark, source)
    county_expr = "IF(match_key IS NULL, NULL, struct(match_key AS key, census_county_name AS name))"
    candidates = (
        matching.state_names(tables["state_crosswalk"])
        .filter(f"project_state NOT IN {TERRITORIES}")
        .join(matching.census_names(tables["census_estimates"]), "state_name", "left")
        .groupBy("project_state")
        .agg(F.expr(f"collect_set({county_expr}) AS known"))
    )
    distances_expr = "transform(known, county -> struct(levenshtein(match_key, county.key) AS distance, county.name))"
    return (
        matching.with_match_key(
            matching.aggregate_by_place(
                tables["loans"].filter("project_county_name IS NOT NULL")
            )
        )
        .join(candidates, "project_state")
        .filter("NOT array_contains(known.key, match_key)")
        .selectExpr("*", f"array_min({distances_expr}) AS nearest")
        .selectExpr(
            *PLACE_COLUMNS,
            "match_key",
            "row_count",
            "amount",
            "nearest.name AS suggestion",
            "nearest.distance",
        )
    )


def loan_dollar_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Report the loan rows and amounts that reach the feature table and those dropped at each step."""
    tables = Tables(spark, source)
    complete_counties = join_conformed(
        profile.select("area_fips") for profile in build_county_profiles(tables)
    )
    source_coverage = (
        matching.build_county_lookup(tables)
        .join(
            complete_counties.selectExpr("area_fips", "true AS complete"),
            "area_fips",
            "left",
        )
        .groupBy(*MATCH_KEY)
        .agg(F.expr("count(complete) > 0 AS has_all_sources"))
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'" for outcome, condition in OUTCOMES.items()
    )
    totals = (
        matching.with_match_key(matching.aggregate_by_place(tables["loans"]))
        .join(get_known_states(tables["state_crosswalk"]), "project_state", "left")
        .join(source_coverage, list(MATCH_KEY), "left")
        .groupBy(F.expr(f"CASE {when_clauses} END"))
        .agg(F.expr("sum(row_count)"), F.expr("coalesce(sum(amount), 0)"))
    )
    by_outcome = dict.fromkeys(OUTCOMES, (0, 0.0)) | {
        outcome: (count, amount) for outcome, count, amount in totals.collect()
    }
    total_amount = sum(amount for _, amount in by_outcome.values())
    rows = [
        (name, count, amount, amount / total_amount if total_amount else None)
        for name, (count, amount) in by_outcome.items()
    ]
    return create_small_df(
        spark,
        rows,
        "outcome STRING, row_count BIGINT, amount DOUBLE, amount_share DOUBLE",
    )


def county_source_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count each model's rows per FIPS code. The product of the counts is the code's number of feature rows."""
    tables = Tables(spark, source)
    count_columns = (
        "bridge_rows",
        "census_rows",
        "wage_rows",
        "vote_rows",
        "urbanicity_rows",
    )
    models = [county_bridge(spark, source), *build_county_profiles(tables)]
    return (
        union_batches(
            model.selectExpr("area_fips", f"{index} AS model")
            for index, model in enumerate(models)
        )
        .filter("area_fips IS NOT NULL")
        .groupBy("area_fips")
        .agg(
            *(
                F.expr(f"count_if(model = {index}) AS {name}")
                for index, name in enumerate(count_columns)
            )
        )
        .join(tables["area_titles"], "area_fips", "left")
        .selectExpr(
            "area_fips",
            "area_title",
            *count_columns,
            f"{' * '.join(count_columns)} AS feature_rows",
        )
    )


def election_code_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check whether splicing each election FIPS code, instead of zero-padding it, keeps, misassigns or drops its votes."""
    tables = Tables(spark, source)
    counties = census_fips_codes(tables["census_estimates"]).selectExpr(
        "area_fips AS spliced", "true AS is_county"
    )
    outcome_expr = "CASE WHEN spliced = padded THEN 'same' WHEN is_county THEN 'wrong_county' ELSE 'lost' END"
    return (
        tables["election_results"]
        .filter("county_fips IS NOT NULL")
        .groupBy("county_fips")
        .agg(F.expr("count(*) AS row_count"))
        .withColumns(
            {
                "spliced": splice_code("county_fips"),
                "padded": restore_code("county_fips"),
            }
        )
        .join(counties, "spliced", "left")
        .selectExpr(
            "county_fips",
            "row_count",
            "spliced",
            "padded",
            f"{outcome_expr} AS outcome",
        )
    )
