"""Match second loans to the same borrower's first loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.audits.records import with_amount
from countylens.functions.names import identity_key
from countylens.operators.joins import join_lookup
from countylens.operators.relational import deduplicate_by_key
from countylens.sources.tables import Tables
from countylens.workspace import checkpoint

# Deduplication keeps the row that sorts highest by these columns for each loan.
_DEDUP_ORDER = (
    "loaded_at",
    "filename",
    "amount",
    "date_approved",
    "jobs_reported",
    "processing_method",
    "borrower_name",
    "borrower_zip",
)
_BORROWER_DATE_KEY = ("name_key", "zip5", "date_approved")


def second_loan_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return each second loan with its borrower's count of prior first loans and its differences from the latest.

    Borrowers are identified by normalized name and five-digit ZIP code. Loans are aggregated by borrower and day
    before windowing, so each window partition has at most one row per day regardless of the number of loans.
    """
    raw_loans = with_amount(Tables(spark, source)["loans"]).select(
        "loan_number", *_DEDUP_ORDER
    )
    loans = checkpoint(
        deduplicate_by_key(raw_loans, ["loan_number"], _DEDUP_ORDER)
        .filter("processing_method IN ('FIRST', 'SECOND')")
        .withColumns(
            {
                "name_key": identity_key("borrower_name"),
                "zip5": F.expr("left(borrower_zip, 5)"),
            }
        )
        .selectExpr(
            "loan_number",
            *_BORROWER_DATE_KEY,
            "amount",
            "jobs_reported",
            "processing_method = 'FIRST' AS is_first",
        )
    )
    running_window = "OVER (PARTITION BY name_key, zip5 ORDER BY date_approved ROWS UNBOUNDED PRECEDING)"
    histories = (
        loans.filter("name_key != '' AND zip5 != '' AND date_approved IS NOT NULL")
        .groupBy(*_BORROWER_DATE_KEY)
        .agg(
            F.expr("count_if(is_first) AS firsts"),
            F.expr("bool_or(NOT is_first) AS has_second"),
            F.expr(
                "min(struct(loan_number, date_approved, amount, jobs_reported)) FILTER (WHERE is_first) AS least"
            ),
        )
        .selectExpr(
            "*",
            f"sum(firsts) {running_window} AS first_loans",
            f"last(least, true) {running_window} AS latest",
        )
        .filter("has_second AND first_loans > 0")
        .select(*_BORROWER_DATE_KEY, "first_loans", "latest.*")
        .toDF(
            *_BORROWER_DATE_KEY,
            "first_loans",
            "first_loan_number",
            "first_date",
            "first_amount",
            "first_jobs",
        )
    )
    return join_lookup(
        loans.filter("NOT is_first"), histories, _BORROWER_DATE_KEY, "left"
    ).selectExpr(
        "loan_number",
        "coalesce(first_loans, 0) AS first_loans",
        "first_loan_number",
        "datediff(date_approved, first_date) AS days_between",
        "try_subtract(jobs_reported, first_jobs) AS jobs_change",
        "try_divide(amount, first_amount) AS amount_ratio",
    )
