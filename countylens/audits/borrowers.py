"""Identify borrowers that share an address or a name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions.names import identity_key
from countylens.operators.components import connected_components
from countylens.operators.joins import join_lookup, filter_frequent_keys
from countylens.sources.tables import Tables
from countylens.workspace import checkpoint

ADDRESS_KEY = ("zip5", "address_key")


def with_identity_keys(loans: DataFrame) -> DataFrame:
    """Add ``name_key`` and the ``ADDRESS_KEY`` columns, normalized to ignore case, whitespace and punctuation."""
    return loans.withColumns(
        {
            "name_key": identity_key("borrower_name"),
            "zip5": F.expr("left(borrower_zip, 5)"),
            "address_key": identity_key("borrower_address"),
        }
    )


def find_shared_addresses(
    keyed_loans: DataFrame, *extra_aggs: str, min_borrowers: int = 3
) -> DataFrame:
    """Return addresses with at least ``min_borrowers`` distinct borrower names.

    The result has a ``borrowers`` count plus the SQL aggregates in ``extra_aggs``. Most addresses have too few
    rows to qualify, so they are filtered out before the distinct count.
    """
    borrower_count_expr = "count(DISTINCT IF(name_key != '' AND address_key != '', name_key, NULL)) AS borrowers"
    return (
        filter_frequent_keys(
            keyed_loans.filter("zip5 IS NOT NULL"), ADDRESS_KEY, min_borrowers
        )
        .groupBy(*ADDRESS_KEY)
        .agg(*map(F.expr, (borrower_count_expr, *extra_aggs)))
        .filter(f"borrowers >= {min_borrowers}")
    )


def shared_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Return addresses with three or more distinct borrower names, with their loan and lender counts."""
    return find_shared_addresses(
        with_identity_keys(Tables(spark, source)["loans"]),
        "count(DISTINCT loan_number) AS loan_count",
        "count(DISTINCT originating_lender_id) AS lenders",
        "min(date_approved) AS first_approved",
        "max(date_approved) AS last_approved",
    )


def build_loan_edges(loans: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` between loans that share an address, or a borrower name within a state.

    Each loan is linked only to the lowest loan number with the same key, giving n - 1 edges instead of all pairs.
    """
    link_key_expr = "explode(array(concat(address_key, '@', zip5), concat(name_key, '#', project_state))) AS trait"
    link_keys = (
        with_identity_keys(loans)
        .selectExpr("loan_number", link_key_expr)
        .filter("trait NOT LIKE '@%' AND trait NOT LIKE '#%'")
    )
    shared_keys = (
        link_keys.groupBy("trait")
        .agg(
            F.expr("min(loan_number) AS smallest"),
            F.expr("max(loan_number) AS largest"),
        )
        .filter("smallest < largest")
        .drop("largest")
    )
    return join_lookup(link_keys, shared_keys, ["trait"]).selectExpr(
        "smallest AS a", "loan_number AS b"
    )


def borrower_networks(spark: SparkSession, source: str) -> DataFrame:
    """Return each loan with the ID (lowest loan number) and size of its network of linked loans."""
    loans = Tables(spark, source)["loans"]
    components = checkpoint(connected_components(build_loan_edges(loans)))
    networks = components.groupBy("component").agg(
        F.expr("min(node) AS network_id"), F.expr("count(*) AS network_size")
    )
    members = join_lookup(components, networks, ["component"]).select(
        "node", "network_id", "network_size"
    )
    singletons = loans.selectExpr(
        "loan_number", "loan_number AS network_id", "1L AS network_size"
    )
    return (
        singletons.union(members)
        .groupBy("loan_number")
        .agg(
            F.expr("min(network_id) AS network_id"),
            F.expr("max(network_size) AS network_size"),
        )
    )
