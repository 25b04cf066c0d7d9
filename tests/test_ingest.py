"""Tests for ingestion from small landing zone files. All data is synthetic, and some is deliberately corrupted."""

import os
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from countylens.ingest.current import CurrentLoans
from countylens.ingest.landing import Landing
from countylens.ingest.loans import (
    LOANS_QUARANTINE_TABLE,
    LOANS_LEDGER_TABLE,
    LOANS_TABLE,
    load_new_loans,
)
from countylens.ingest.wages import (
    WAGES_REJECTS_TABLE,
    WAGES_TABLE,
    load_wages,
    unpack_wages,
)
from countylens.sinks.table import StoredTable
from countylens.sinks.warehouse import BRONZE
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_loan,
    to_tuples,
    write_files,
    make_zip,
)


def make_wage_archive(*records):
    header = "area_fips,own_code,industry_code,year,qtr,total_annual_wages,size_code"
    return make_zip({"01001.csv": "\n".join([header, *records])})


@pytest.fixture
def landing(tmp_path):
    return Landing(write_files(tmp_path / "landing", {}))


def test_rejects_loans_table_not_partitioned_by_load_id(spark, warehouse, landing):
    warehouse.table(BRONZE, LOANS_TABLE).replace(
        spark.createDataFrame(make_arrow_table(LOANS_TABLE, [make_loan(1)]))
    )
    with pytest.raises(ValueError, match="must be partitioned by load_id"):
        load_new_loans(warehouse, landing)


def test_loan_load_interrupted_before_commit_completes_on_retry(
    warehouse, landing, monkeypatch
):
    write_files(landing.folder(LOANS_TABLE), {"a.csv": "LoanNumber\n1\nPENDING\n"})
    original_point = StoredTable._point

    def fail_on_loans_commit(self, change, folder):
        if self.name.endswith(LOANS_TABLE):
            raise InterruptedError
        original_point(self, change, folder)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(StoredTable, "_point", fail_on_loans_commit)
        load_new_loans(warehouse, landing)
    assert warehouse.table(BRONZE, LOANS_TABLE).count() == 0
    load_new_loans(warehouse, landing)
    assert [
        warehouse.table(BRONZE, name).count()
        for name in (LOANS_TABLE, LOANS_QUARANTINE_TABLE)
    ] == [1, 1]


def test_arrival_log_overrides_file_modification_times(spark, warehouse, landing):
    two_year_archive = make_wage_archive("01001,5,10,2019,A,1", "01001,5,10,2020,A,1")
    write_files(
        landing.folder(WAGES_TABLE),
        {"a.zip": two_year_archive, "b.zip": make_wage_archive("01001,5,10,2019,A,2")},
    )
    arrivals_df = spark.sql(
        "SELECT 'b.zip' AS archive_name, TIMESTAMP '2001-01-01' AS landed_at"
    )
    load_wages(warehouse, Landing(landing.root, arrivals=arrivals_df))
    assert_same_rows(
        warehouse.read(BRONZE, WAGES_TABLE).select("year", "total_annual_wages"),
        [(2019, 1), (2020, 1)],
    )
    recent_df = unpack_wages(
        spark,
        Landing(landing.root, arrivals=arrivals_df),
        datetime(2002, 1, 1, tzinfo=UTC),
    )
    assert set(to_tuples(recent_df.select("archive_name"))) == {("a.zip",)}


def corrupt_files(paths):
    """Overwrite files with invalid content while preserving their size and timestamps."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"a,a\n".ljust(original_stat.st_size)[: original_stat.st_size])
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_rerun_reads_no_source_files_or_stored_rows(warehouse, landing):
    write_files(
        landing.folder(LOANS_TABLE),
        {"a.csv": "LoanNumber,JobsReported\n1,3.0\n2,3.5\n3.0,1\n", "empty.csv": ""},
    )
    write_files(
        landing.folder(WAGES_TABLE), {"a.zip": make_wage_archive("01001,5,10,2019,A,1")}
    )
    load_new_loans(warehouse, landing)
    load_wages(warehouse, landing)
    assert_same_rows(
        warehouse.read(BRONZE, LOANS_TABLE).select("loan_number", "jobs_reported"),
        [(1, 3), (2, None)],
    )
    assert_same_rows(
        warehouse.read(BRONZE, LOANS_LEDGER_TABLE).select("name"),
        [("a.csv",), ("empty.csv",)],
    )

    def list_data_files():
        dfs = (warehouse.read(BRONZE, name) for name in (LOANS_TABLE, WAGES_TABLE))
        return {Path(urlparse(uri).path) for df in dfs for uri in df.inputFiles()}

    files_before = list_data_files()
    corrupt_files([*files_before, *Path(landing.root).glob("*/*")])
    assert load_new_loans(warehouse, landing) == [] and load_wages(
        warehouse, landing
    ) == (0, 0)
    assert list_data_files() == files_before


def test_late_arriving_older_archive_does_not_overwrite_newer_rows(warehouse, landing):
    two_year_archive = make_wage_archive("01001,5,10,2019,A,1", "01001,5,10,2020,A,1")
    folder = write_files(landing.folder(WAGES_TABLE), {"new.zip": two_year_archive})
    load_wages(warehouse, landing)
    write_files(
        folder,
        {"old.zip": make_wage_archive("01001,5,10,2019,A,9", "01003,5,10,2019,A,9")},
    )
    os.utime(f"{folder}/old.zip", (0, 0))
    load_wages(warehouse, landing)
    stored_df = warehouse.read(BRONZE, WAGES_TABLE).select(
        "area_fips", "year", "total_annual_wages"
    )
    assert_same_rows(
        stored_df, [("01001", 2019, 1), ("01001", 2020, 1), ("01003", 2019, 9)]
    )


def test_current_loans_reports_changes_per_batch(spark, warehouse):
    current_loans = CurrentLoans(warehouse, in_order=True)
    earlier_load_time = datetime(2020, 1, 1, tzinfo=UTC)
    first_batch = [
        make_loan(1, loan_status="Active"),
        make_loan(2, loan_status="Active"),
        make_loan(2),
    ]
    second_batch = [make_loan(1, loaded_at=earlier_load_time), make_loan(3)]
    for batch_id, batch in ((1, first_batch), (2, second_batch), (2, second_batch)):
        current_loans.merge(
            spark.createDataFrame(make_arrow_table(LOANS_TABLE, batch)), batch_id
        )
    changes_df = current_loans.changes(2).select("loan_number", "loan_status", "action")
    assert_same_rows(
        changes_df, [(1, None, "updated"), (2, "Active", "kept"), (3, None, "inserted")]
    )


def test_merge_writes_only_the_incoming_batch(spark, warehouse):
    current_loans = CurrentLoans(warehouse)
    stale_loan = make_loan(1, loaded_at=datetime(2020, 1, 1, tzinfo=UTC))
    restated_loan = make_loan(3, filename="second.csv")
    batches = (
        [make_loan(1), make_loan(2)],
        [make_loan(3)],
        [stale_loan, make_loan(2)],
        [restated_loan, make_loan(4)],
    )
    file_snapshots = []
    for batch_id, batch in enumerate(batches):
        current_loans.merge(
            spark.createDataFrame(make_arrow_table(LOANS_TABLE, batch)), batch_id
        )
        file_snapshots.append(set(current_loans.read().inputFiles()))
    assert file_snapshots[0] < file_snapshots[1] < file_snapshots[2] < file_snapshots[3]
    assert current_loans.table.deltas.count() == sum(map(len, batches))
    history_df = current_loans.read().select("loan_number", "first_batch", "last_batch")
    assert_same_rows(history_df, [(1, 0, 0), (2, 0, 0), (3, 1, 3), (4, 3, 3)])
