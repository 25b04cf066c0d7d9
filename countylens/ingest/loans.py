"""Incremental, exactly-once ingestion of loan files."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.files import Manifest
from countylens.frames import run_concurrently
from countylens.ingest.landing import Landing
from countylens.operators.relational import deduplicate_by_key
from countylens.sinks.table import StoredTable
from countylens.sinks.warehouse import BRONZE, Warehouse
from countylens.sources.delimited import scan_delimited
from countylens.sources.schemas import LOAN_FIELDS, TABLE_COLUMNS
from countylens.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

LOANS_TABLE = "loans"
LOANS_QUARANTINE_TABLE = "loans_quarantine"
LOANS_LEDGER_TABLE = "loans_ledger"
LOAN_KEY = ("loan_number", "filename")

# Partition column shared by rows committed together: the load timestamp in epoch microseconds.
LOAD_ID = "load_id"

# Integer columns that spreadsheets may export with a decimal point, e.g. 3.0.
_INTEGER_COLUMNS = ("jobs_reported", "term_months", "originating_lender_id")

# Sort columns for deduplicating a loan within a file; the record with the highest values is kept.
_DEDUP_ORDER = (
    "current_approval_amount",
    "forgiveness_amount",
    "initial_approval_amount",
    "payroll_proceed",
    "project_county_name",
    "project_state",
)


class LoanLoadResult(NamedTuple):
    """Summary of a committed load: the number of files and of records with and without a loan number."""

    load_id: int
    files: int
    keyed: int
    keyless: int


def scan_loans(
    spark: SparkSession, landing: Landing, files: Manifest | None = None
) -> DataFrame:
    """Read all landed loan files, or only ``files``, as typed records with a ``filename`` column."""
    files = files or landing.files(spark, LOANS_TABLE)
    return scan_delimited(
        files, LOAN_FIELDS, landing.text_format(LOANS_TABLE), lenient=_INTEGER_COLUMNS
    )


def get_loans_table(warehouse: Warehouse) -> StoredTable:
    """Return the bronze loans table, creating it if it does not exist."""
    table = warehouse.table(BRONZE, LOANS_TABLE)
    table.create_partitioned(TABLE_COLUMNS[LOANS_TABLE], LOAD_ID)
    if table.partition_column() != LOAD_ID:
        raise ValueError(
            f"{table.name} must be partitioned by {LOAD_ID}; import it into a new bronze layer first"
        )
    return table


def _sync_ledger(warehouse: Warehouse, loans_table: StoredTable) -> StoredTable:
    """Return the ledger holding the ``name`` of every loaded file, partitioned by load.

    Entries missing after an import or an interrupted load are backfilled from the loans table.
    """
    ledger = warehouse.table(BRONZE, LOANS_LEDGER_TABLE)
    ledger.create_partitioned({"name": "string"}, LOAD_ID)
    for load_id in set(loans_table.partitions()) - set(ledger.partitions()):
        filenames_df = (
            loans_table.read()
            .filter(f"{LOAD_ID} = {load_id}")
            .selectExpr("filename AS name")
            .distinct()
        )
        ledger.add_partition(filenames_df, LOAD_ID, load_id)
    return ledger


def load_new_loans(
    warehouse: Warehouse, landing: Landing, files: Manifest | None = None
) -> list[LoanLoadResult]:
    """Load the landed files (or ``files``) not yet in ``loans_ledger``. Return an empty list if there are none.

    The key is (loan number, filename), so a new file never conflicts with existing rows and the merge reduces
    to deduplicating and appending. Rows are added as one partition in a single catalog operation, so each file
    is committed atomically. Records without a loan number go to ``loans_quarantine``.
    """
    spark = warehouse.spark
    loans_table = get_loans_table(warehouse)
    tasks = (
        lambda: files or landing.files(spark, LOANS_TABLE),
        lambda: _sync_ledger(warehouse, loans_table),
    )
    manifest, ledger = run_concurrently(spark, lambda task: task(), tasks)
    pending = manifest.narrowed(manifest.rows.join(ledger.read(), "name", "left_anti"))
    if not pending.count:
        return []
    result = _load_files(
        loans_table, warehouse.table(BRONZE, LOANS_QUARANTINE_TABLE), landing, pending
    )
    ledger.add_partition(pending.rows.select("name"), LOAD_ID, result.load_id)
    return [result]


def _load_files(
    loans_table: StoredTable, quarantine: StoredTable, landing: Landing, files: Manifest
) -> LoanLoadResult:
    load_id = time.time_ns() // 1000
    records_df, counts = checkpoint_with_metrics(
        scan_loans(loans_table.spark, landing, files).withColumn(
            "loaded_at", F.timestamp_micros(F.lit(load_id))
        ),
        keyed="count(loan_number)",
        keyless="count_if(loan_number IS NULL)",
    )
    # Commit the quarantine first, skipping files already in it, so a failure between the writes is safe to retry.
    if counts["keyless"]:
        invalid_df = records_df.filter("loan_number IS NULL").hint("rebalance")
        if quarantine.exists():
            invalid_df = invalid_df.join(
                quarantine.read().select("filename").distinct(), "filename", "left_anti"
            )
        quarantine.add_partition(invalid_df, LOAD_ID, load_id)
        log.warning(
            "%d records without a loan number were skipped; see %s",
            counts["keyless"],
            quarantine.name,
        )
    if counts["keyed"]:
        valid_df = records_df.filter("loan_number IS NOT NULL")
        loans_table.add_partition(
            deduplicate_by_key(valid_df, LOAN_KEY, _DEDUP_ORDER), LOAD_ID, load_id
        )
    log.info("Merged %d records from %d loan files", counts["keyed"], files.count)
    return LoanLoadResult(load_id, files.count, **counts)


def read_loaded_rows(
    warehouse: Warehouse, loads: Sequence[LoanLoadResult]
) -> DataFrame:
    """Read the loans table partitions written by ``loads``."""
    load_ids = ", ".join(["NULL", *(str(load.load_id) for load in loads)])
    return warehouse.read(BRONZE, LOANS_TABLE).filter(f"{LOAD_ID} IN ({load_ids})")


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the loan count and approved amount per file, for reconciliation with the publisher's totals."""
    totals = F.expr("count(*) AS loan_count"), F.expr(
        "sum(current_approval_amount) AS current_approval_amount"
    )
    return warehouse.read(BRONZE, LOANS_TABLE).groupBy("filename").agg(*totals)
