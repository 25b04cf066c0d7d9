"""Match the county names reported on loans to census counties.

Matching is an exact join on a normalized key within a state. It depends only on a loan's place, so jobs
first aggregate the loans by ``PLACE_COLUMNS`` and then match a few thousand spellings instead of every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.functions.codes import compose_fips
from countylens.functions.names import official_county_key, reported_county_key
from countylens.functions.numbers import finite_sum
from countylens.sources.tables import Tables

PLACE_COLUMNS = ("project_state", "project_county_name")
MATCH_KEY = ("project_state", "match_key")

# Territory and military address codes, which are excluded from the county analysis.
TERRITORIES = ("PR", "MP", "AE", "VI", "AS", "GU")


def state_names(states: DataFrame) -> DataFrame:
    """Return the ``state_name`` for each two-letter code, keyed by ``project_state`` to join with loans."""
    return states.selectExpr("stusab AS project_state", "state_name")


def _as_non_nullable(key: Column) -> Column:
    """Make a join key non-nullable, so Spark does not push a null check below the aggregate and compute it per row."""
    return F.coalesce(key, F.lit("NO NAME"))


def census_names(census: DataFrame) -> DataFrame:
    """Return the distinct named census counties with their FIPS codes and match keys."""
    counties = census.filter("ctyname IS NOT NULL").select(
        "stname", "ctyname", compose_fips("state", "county")
    )
    distinct_counties = counties.toDF(
        "state_name", "census_county_name", "area_fips"
    ).distinct()
    return distinct_counties.withColumn(
        "match_key", _as_non_nullable(official_county_key("census_county_name"))
    )


def with_match_key(places: DataFrame) -> DataFrame:
    """Add the ``match_key`` for each row's place. A missing name gets a sentinel key that matches no county."""
    return places.withColumn(
        "match_key",
        _as_non_nullable(reported_county_key("project_county_name", "project_state")),
    )


def aggregate_by_spelling(
    loans: DataFrame,
    states: DataFrame,
    amount_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate loans by state name and county spelling, summing finite ``amount_cols`` and collecting ``match_keys``.

    Territories get no keys, so they never match. ``by`` lists additional grouping columns.
    """
    sums = [finite_sum(name).alias(name) for name in amount_cols]
    places = (
        loans.filter("project_county_name IS NOT NULL")
        .groupBy(*by, *PLACE_COLUMNS)
        .agg(F.count("*"), *sums)
    )
    match_keys = F.expr(
        f"collect_set(IF(project_state IN {TERRITORIES}, NULL, match_key)) AS match_keys"
    )
    return (
        with_match_key(places)
        .join(state_names(states), "project_state")
        .groupBy(*by, "state_name", "project_county_name")
        .agg(*sums, match_keys)
    )


def match_counties(spellings: DataFrame, census: DataFrame) -> DataFrame:
    """Join each row from ``aggregate_by_spelling`` to every census county that it matches."""
    exploded = spellings.selectExpr("*", "explode(match_keys) AS match_key")
    return exploded.join(census_names(census), ["state_name", "match_key"]).drop(
        "match_keys", "match_key"
    )


def build_county_lookup(tables: Tables) -> DataFrame:
    """Build the lookup of matchable census counties by ``MATCH_KEY``. Its size does not depend on the loans."""
    states = state_names(tables["state_crosswalk"]).filter(
        f"project_state NOT IN {TERRITORIES}"
    )
    return census_names(tables["census_estimates"]).join(states, "state_name")


def build_fips_lookup(tables: Tables) -> DataFrame:
    """Return one ``area_fips`` per ``MATCH_KEY``, taking the smallest when several counties share a key."""
    return (
        build_county_lookup(tables)
        .groupBy(*MATCH_KEY)
        .agg(F.expr("min(area_fips) AS area_fips"))
    )


def aggregate_by_place(
    loans: DataFrame, by: Sequence[str] = (), also: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and the sum of finite current approval amounts (``amount``) per place.

    ``by`` adds grouping keys and ``also`` adds aggregates, both as SQL expressions.
    """
    return loans.groupBy(*PLACE_COLUMNS, *map(F.expr, by)).agg(
        F.expr("count(*) AS row_count"),
        finite_sum("current_approval_amount").alias("amount"),
        *map(F.expr, also),
    )


def join_fips_codes(place_totals: DataFrame, tables: Tables) -> DataFrame:
    """Add ``area_fips`` to rows already aggregated by place, dropping unmatched rows."""
    return (
        with_match_key(place_totals)
        .join(build_fips_lookup(tables), list(MATCH_KEY))
        .drop("match_key")
    )


def match_loan_places(loans: DataFrame, counties: DataFrame) -> DataFrame:
    """Join the distinct loan places to ``counties``, the output of ``build_fips_lookup`` plus any extra columns."""
    return (
        with_match_key(loans.select(*PLACE_COLUMNS).distinct())
        .join(counties, list(MATCH_KEY))
        .drop("match_key")
    )
