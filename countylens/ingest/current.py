"""Current-state table with one row per loan, maintained by batch upserts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from countylens.sinks.keyed import KeyedTable
from countylens.sinks.warehouse import SILVER, Warehouse
from countylens.sources.tables import Tables

# Sort columns for selecting a loan's latest row; higher values are more recent.
RECENCY_ORDER = (
    "loaded_at",
    "filename",
    "current_approval_amount",
    "forgiveness_amount",
    "loan_status",
)

LOAN_STATE_COLUMNS = (
    "loan_number",
    "filename",
    "loan_status",
    "current_approval_amount",
    "forgiveness_amount",
)

DEFAULT_CUTOFF = datetime(2023, 3, 1, tzinfo=UTC)


class CurrentLoans:
    """The latest state of each loan, with the ``first_batch`` that contained it and the ``last_batch`` that wrote it.

    With ``in_order``, a later batch always overwrites a loan's row. Otherwise the most recent row is kept,
    regardless of arrival order. A merge writes only the incoming batch (see ``KeyedTable``).
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "current_loans", in_order: bool = False
    ):
        # For out-of-order batches, break ties between identical rows in favor of the earliest batch.
        order_by = (
            ["last_batch", *RECENCY_ORDER]
            if in_order
            else [*RECENCY_ORDER, "seniority"]
        )
        self.table = KeyedTable(
            warehouse, SILVER, name, ["loan_number"], order_by, earliest=["first_batch"]
        )

    def merge(self, loans_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch."""
        batch_exprs = (
            f"{batch_id}L AS first_batch",
            f"{batch_id}L AS last_batch",
            f"{-batch_id}L AS seniority",
        )
        self.table.merge(
            loans_df.selectExpr("loan_number", *RECENCY_ORDER, *batch_exprs)
        )

    def read(self) -> DataFrame:
        """Return the current row for each loan."""
        return self.table.read().drop("seniority")

    def changes(self, batch_id: int) -> DataFrame:
        """Return every loan with the latest batch's ``action``: ``inserted``, ``updated`` or ``kept``."""
        action = f"CASE {batch_id} WHEN first_batch THEN 'inserted' WHEN last_batch THEN 'updated' ELSE 'kept' END"
        return self.read().selectExpr("*", f"{action} AS action")


def merge_loan_batches(
    spark: SparkSession,
    source: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each loan's current row and whether the rows loaded since ``cutoff`` inserted, updated or kept it.

    Earlier rows are written to ``warehouse`` (a scratch warehouse by default), then later rows are upserted.
    """
    loans_df = Tables(spark, source)["loans"]
    is_incremental = loans_df["loaded_at"] >= cutoff
    current_loans = CurrentLoans(
        warehouse or Warehouse.scratch(spark), "merged_loans", in_order=True
    )
    current_loans.merge(loans_df.filter(~is_incremental), batch_id=1)
    current_loans.merge(loans_df.filter(is_incremental), batch_id=2)
    return current_loans.changes(batch_id=2).select(*LOAN_STATE_COLUMNS, "action")
