"""Audit invalid, duplicate and revised loan records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.analysis.industry import HAS_DETAILED_INDUSTRY
from countylens.audits.coverage import get_known_states
from countylens.functions.numbers import finite_or_null
from countylens.operators.joins import join_lookup, filter_frequent_keys
from countylens.operators.ordering import with_row_number
from countylens.operators.relational import deduplicate_by_key
from countylens.sources.tables import Tables
from countylens.workspace import Outputs

# Maps each rule to the condition a valid row must satisfy. A null result counts as a violation.
VALIDATION_RULES = {
    "bad_amount": "current_approval_amount > 0 AND current_approval_amount < double('inf')",
    "unknown_state": "known_state",
    "no_county": "trim(project_county_name) != ''",
    "bad_jobs": "jobs_reported > 0",
    "bad_industry": HAS_DETAILED_INDUSTRY,
    "bad_dates": "coalesce(forgiveness_date, date_approved) >= date_approved",
    "repeated_key": "copies IS NULL",
}

RECORD_KEY = ("loan_number", "filename")


def with_amount(loans: DataFrame) -> DataFrame:
    """Add ``amount``: the current approval amount, or null if it is not finite."""
    return loans.withColumn("amount", finite_or_null("current_approval_amount"))


def with_rule_violations(loans: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the rules each row violates, and ``verdict``: ``passed`` or ``quarantined``."""
    duplicate_keys = (
        loans.groupBy(*RECORD_KEY)
        .agg(F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    violation_exprs = ", ".join(
        f"IF({condition}, array(), array('{rule}'))"
        for rule, condition in VALIDATION_RULES.items()
    )
    return (
        join_lookup(loans, duplicate_keys, RECORD_KEY, "left")
        .join(get_known_states(states), "project_state", "left")
        .select(*loans.columns, F.expr(f"concat({violation_exprs}) AS broken_rules"))
        .selectExpr(
            "*", "IF(size(broken_rules) = 0, 'passed', 'quarantined') AS verdict"
        )
    )


def loan_quality_checks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the row count and amount failing each validation rule, and write all rows partitioned by verdict."""
    tables = Tables(spark, source)
    validated = with_rule_violations(tables["loans"], tables["state_crosswalk"])
    written = Outputs(spark, "loan_quality_checks", output).write(
        "loans", validated, partition_by="verdict"
    )
    failure_conditions = {
        **{
            rule: f"array_contains(broken_rules, '{rule}')" for rule in VALIDATION_RULES
        },
        "any": "verdict = 'quarantined'",
    }
    summary_exprs = ", ".join(
        f"""struct('{rule}' AS rule, count_if({condition}) AS failed,
                   try_divide(count_if({condition}), count(*)) AS failed_share,
                   coalesce(sum(amount) FILTER (WHERE {condition}), 0) AS amount)"""
        for rule, condition in failure_conditions.items()
    )
    return (
        with_amount(written)
        .selectExpr(f"array({summary_exprs}) AS report")
        .selectExpr("inline(report)")
    )


def loan_double_counting(spark: SparkSession, source: str) -> DataFrame:
    """Report, per state, the amount on each loan's latest row and the surplus from duplicate and superseded rows."""
    loans = with_amount(Tables(spark, source)["loans"])
    dedup_order = ["loaded_at", "filename", "amount", "project_state"]
    current = deduplicate_by_key(
        loans.select("loan_number", *dedup_order), ["loan_number"], dedup_order
    )
    combined = loans.selectExpr(
        "loan_number", "project_state", "amount", "false AS is_current"
    ).union(
        current.selectExpr(
            "loan_number", "project_state", "amount", "true AS is_current"
        )
    )
    versions = combined.groupBy("loan_number", "project_state", "amount").agg(
        F.expr("count_if(NOT is_current) AS copies"),
        F.expr("count_if(is_current) AS counted"),
    )
    return versions.groupBy("project_state").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(counted) AS current_rows"),
        F.expr("coalesce(sum(amount * copies), 0) AS gross_amount"),
        F.expr("coalesce(sum(amount * counted), 0) AS current_amount"),
        F.expr("coalesce(sum(amount * (copies - counted)), 0) AS surplus_amount"),
    )


def loan_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Return each change a later file made to a loan's amount, status or county, with the old and new values.

    All versions of loans with multiple rows get a global row number and are self-joined to the previous version
    on it. This avoids skew when a loan appears in a very large number of files.
    """
    tracked_columns = ("amount", "status", "county")
    loans = with_amount(Tables(spark, source)["loans"]).selectExpr(
        *RECORD_KEY,
        "loaded_at",
        "amount",
        "loan_status AS status",
        "project_county_name AS county",
    )
    versions = deduplicate_by_key(
        filter_frequent_keys(loans, ["loan_number"], 2),
        RECORD_KEY,
        ["loaded_at", *tracked_columns],
    )
    history, _ = with_row_number(versions, ["loan_number", "loaded_at", "filename"])
    return (
        history.join(
            history.selectExpr("position + 1 AS position", "struct(*) AS old"),
            "position",
        )
        .filter("old.loan_number <=> loan_number")
        .filter(
            f"NOT ({' AND '.join(f'old.{name} <=> {name}' for name in tracked_columns)})"
        )
        .selectExpr(
            *RECORD_KEY,
            "old.filename AS previous_filename",
            *(
                column
                for name in tracked_columns
                for column in (f"old.{name} AS old_{name}", f"{name} AS new_{name}")
            ),
        )
    )
