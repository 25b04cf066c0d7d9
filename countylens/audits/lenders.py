"""Identify lenders whose volume or lending patterns could skew the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.analysis.programme import FARM_PREFIX
from countylens.audits.records import with_amount
from countylens.functions.numbers import finite_or_null
from countylens.operators.joins import join_lookup
from countylens.operators.quantiles import median_per_key
from countylens.operators.relational import union_batches
from countylens.plans.matching import PLACE_COLUMNS
from countylens.sources.tables import Tables
from countylens.workspace import checkpoint, checkpoint_with_metrics

LENDER_KEY = "originating_lender_id"


def lender_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each lender's most common name, volume, number of places, median loan amount and forgiven share.

    A single scan pre-aggregates by lender *and* name, loan or place, which avoids skew by spreading a large
    lender's rows across all tasks. The medians require a second scan.
    """
    loans = with_amount(Tables(spark, source)["loans"]).withColumnRenamed(
        "originating_lender", "name"
    )
    dimensions = (["name"], ["loan_number"], list(PLACE_COLUMNS))
    name_filter = "FILTER (WHERE is_name)"
    lender_stats, metrics = checkpoint_with_metrics(
        loans.groupingSets(
            [[LENDER_KEY, *dimension] for dimension in dimensions],
            LENDER_KEY,
            *sum(dimensions, []),
        )
        .agg(
            F.expr("grouping(name) = 0 AS is_name"),
            F.expr("count(*) AS named"),
            F.expr("sum(amount) AS amount"),
            F.count_if(finite_or_null("forgiveness_amount") > 0).alias("forgiven"),
        )
        .groupBy(LENDER_KEY)
        .agg(
            F.expr(
                "(min(struct(-named, name)) FILTER (WHERE name IS NOT NULL)).name AS lender_name"
            ),
            F.expr(f"sum(named) {name_filter} AS row_count"),
            F.expr("count(loan_number) AS loan_count"),
            F.expr(f"count({', '.join(PLACE_COLUMNS)}) AS places"),
            F.expr(f"sum(amount) {name_filter} AS amount"),
            F.expr(
                f"sum(forgiven) {name_filter} / sum(named) {name_filter} AS forgiven_share"
            ),
        ),
        total="sum(amount)",
    )
    columns = (
        "lender_name",
        "row_count",
        "loan_count",
        "places",
        "amount",
        "median_amount",
    )
    amount_share = F.try_divide("amount", F.lit(metrics["total"]).cast("double"))
    return (
        union_batches(
            [lender_stats, median_per_key(loans, LENDER_KEY, "amount", "median_amount")]
        )
        .groupBy(LENDER_KEY)
        .agg(
            *(F.expr(f"max({name}) AS {name}") for name in (*columns, "forgiven_share"))
        )
        .select(
            LENDER_KEY, *columns, amount_share.alias("amount_share"), "forgiven_share"
        )
    )


def compute_excess_farm_loans(loans: DataFrame) -> DataFrame:
    """Compute each lender's farm loan count, the count expected from local rates, and the z-score of the difference."""
    lender_place_counts = checkpoint(
        loans.dropna(subset=[LENDER_KEY, "naics_code", *PLACE_COLUMNS])
        .groupBy(LENDER_KEY, *PLACE_COLUMNS)
        .agg(
            F.expr("count(*) AS loans"),
            F.expr(f"count_if(startswith(naics_code, '{FARM_PREFIX}')) AS farms"),
        )
    )
    farm_rates = lender_place_counts.groupBy(*PLACE_COLUMNS).agg(
        F.expr("sum(farms) / sum(loans) AS rate")
    )
    return (
        join_lookup(lender_place_counts, farm_rates, PLACE_COLUMNS)
        .groupBy(LENDER_KEY)
        .agg(
            F.expr("sum(loans) AS row_count"),
            F.expr("sum(farms) AS farm_rows"),
            F.expr("sum(loans * rate) AS expected"),
            F.expr("sum(loans * rate * (1 - rate)) AS variance"),
        )
        .selectExpr(
            "* EXCEPT (variance)",
            "try_divide(farm_rows - expected, sqrt(variance)) AS z",
        )
    )


def phantom_farm_lenders(spark: SparkSession, source: str) -> DataFrame:
    """Score lenders by how far their farm loan count exceeds the count expected for the places they lend in."""
    return compute_excess_farm_loans(Tables(spark, source)["loans"])
