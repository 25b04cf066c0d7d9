"""Ingestion of annual wage ZIP archives, which contain one CSV member per area."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.files import Manifest
from countylens.frames import run_concurrently
from countylens.ingest.landing import Landing
from countylens.ingest.ledger import Ledger
from countylens.sinks.keyed import KeyedTable
from countylens.sinks.warehouse import BRONZE, Warehouse
from countylens.sources import archives
from countylens.sources.schemas import TABLE_COLUMNS
from countylens.workspace import checkpoint

log = logging.getLogger(__name__)

WAGES_TABLE = "annual_wages"
WAGES_QUARANTINE_TABLE = "annual_wages_quarantine"
WAGES_REJECTS_TABLE = "annual_wages_rejects"
WAGE_COLUMNS = TABLE_COLUMNS[WAGES_TABLE]
WAGE_KEY = ("area_fips", "own_code", "industry_code", "year", "qtr")

# County and state files have a five-digit FIPS code in their name; notes and metro area files do not.
AREA_MEMBER_PATTERN = "[0-9]{5}"

# Sort columns for deduplicating by key; the record with the highest values is kept.
_DEDUP_ORDER = (
    "landed_at",
    "archive_name",
    "total_annual_wages",
    "annual_avg_emplvl",
    "oty_annual_avg_emplvl_chg",
)


class WageLoadResult(NamedTuple):
    """Total counts, after a load, of rejected archive members and of records quarantined for an incomplete key."""

    rejected: int
    quarantined: int


def get_wages_table(warehouse: Warehouse) -> KeyedTable:
    """Return the bronze wages table. Imported rows have no ``landed_at``, so any loaded record supersedes them."""
    return KeyedTable(warehouse, BRONZE, WAGES_TABLE, WAGE_KEY, _DEDUP_ORDER)


def _list_landed_archives(
    spark: SparkSession, landing: Landing, landed_since: datetime | None
) -> Manifest:
    manifest = landing.files(spark, WAGES_TABLE)
    if landing.arrivals is not None:
        arrivals_df = landing.arrivals.selectExpr("archive_name AS name", "landed_at")
        joined_df = manifest.rows.join(arrivals_df, "name", "left")
        manifest = replace(
            manifest,
            rows=joined_df.selectExpr(
                "name", "size", "coalesce(landed_at, modified) AS modified"
            ),
        )
    if landed_since is not None:
        manifest = manifest.narrowed(
            manifest.rows.filter(manifest.rows["modified"] >= landed_since)
        )
    return manifest


def _unpack_area_members(files: Manifest) -> DataFrame:
    return archives.unpack_archives(files, AREA_MEMBER_PATTERN, list(WAGE_COLUMNS))


def unpack_wages(
    spark: SparkSession, landing: Landing, landed_since: datetime | None = None
) -> DataFrame:
    """Unpack the landed wage archives into records and errors (see ``unpack_archives``)."""
    return _unpack_area_members(_list_landed_archives(spark, landing, landed_since))


def scan_wages(spark: SparkSession, landing: Landing) -> DataFrame:
    """Read all valid area files as typed records tagged with their archive and member names."""
    return archives.archive_records(unpack_wages(spark, landing), WAGE_COLUMNS)


def _overwrite_archive_errors(
    warehouse: Warehouse, table_name: str, errors_df: DataFrame, unpacked_df: DataFrame
) -> None:
    """Overwrite the stored errors for the archives in ``unpacked_df``, preserving those of other archives."""
    table = warehouse.table(BRONZE, table_name)
    if table.exists():
        retained_df = table.read().join(
            unpacked_df.select("archive_name").distinct(), "archive_name", "left_anti"
        )
        errors_df = retained_df.unionByName(errors_df, allowMissingColumns=True)
    table.replace(errors_df.hint("rebalance"))


def store_rejects(warehouse: Warehouse, unpacked_df: DataFrame) -> None:
    """Record corrupt archives and members in ``annual_wages_rejects``."""
    _overwrite_archive_errors(
        warehouse,
        WAGES_REJECTS_TABLE,
        archives.archive_rejects(unpacked_df),
        unpacked_df,
    )


def load_wages(
    warehouse: Warehouse,
    landing: Landing,
    years: Collection[int] | None = None,
    landed_since: datetime | None = None,
) -> WageLoadResult:
    """Upsert the archives not yet in the ledger, optionally filtered by ``years`` or ``landed_since``.

    An archive's year is the first four consecutive digits in its name. Skipped archives can be loaded later.
    The most recently landed record per key is kept regardless of load order, without rewriting existing files.
    Corrupt members go to the rejects table and records with an incomplete key go to the quarantine table.
    """
    spark = warehouse.spark
    ledger = Ledger(warehouse, WAGES_TABLE)
    manifest = _list_landed_archives(spark, landing, landed_since)
    if years is not None:
        year = F.regexp_substr("name", F.lit("[0-9]{4}")).cast("int")
        manifest = manifest.narrowed(manifest.rows.filter(year.isin(list(years))))
    pending = ledger.pending(manifest)
    tasks = [
        warehouse.table(BRONZE, name).count
        for name in (WAGES_REJECTS_TABLE, WAGES_QUARANTINE_TABLE)
    ]
    if pending.count:
        _write_wage_tables(warehouse, checkpoint(_unpack_area_members(pending)))
        tasks.append(lambda: ledger.record(pending))
    result = WageLoadResult(*run_concurrently(spark, lambda task: task(), tasks)[:2])
    if any(result):
        log.warning(
            "%d broken members and %d keyless records are in %s and %s",
            *result,
            WAGES_REJECTS_TABLE,
            WAGES_QUARANTINE_TABLE,
        )
    return result


def _write_wage_tables(warehouse: Warehouse, unpacked_df: DataFrame) -> None:
    records_df = archives.archive_records(
        unpacked_df, WAGE_COLUMNS, archives.extra_columns(unpacked_df)
    )
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in WAGE_KEY)
    writes = (
        lambda: store_rejects(warehouse, unpacked_df),
        lambda: _overwrite_archive_errors(
            warehouse,
            WAGES_QUARANTINE_TABLE,
            records_df.filter(f"NOT ({has_key})"),
            unpacked_df,
        ),
        lambda: get_wages_table(warehouse).merge(records_df.filter(has_key)),
    )
    run_concurrently(warehouse.spark, lambda write: write(), writes)


def diff_wages(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the keys ``inserted`` or ``updated`` between two wages snapshots, with old and new jobs and wages."""
    metrics = "struct(annual_avg_emplvl AS jobs, total_annual_wages AS wages, oty_annual_avg_emplvl_chg)"
    return (
        after_df.selectExpr(*WAGE_KEY, f"{metrics} AS new")
        .join(
            before_df.selectExpr(*WAGE_KEY, f"{metrics} AS old"), list(WAGE_KEY), "left"
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *WAGE_KEY,
            "IF(old IS NULL, 'inserted', 'updated') AS action",
            *(
                f"{version}.{metric} AS {version}_{metric}"
                for metric in ("jobs", "wages")
                for version in ("old", "new")
            ),
        )
    )
