"""Tests that streaming jobs match batch results after failing between a micro-batch write and its checkpoint commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from countylens.analysis.loan_size import fit_loan_size
from countylens.ingest.current import CurrentLoans
from countylens.ingest.landing import Landing
from countylens.plans.models import county_features
from countylens.regression.covariance import classical
from countylens.sinks.warehouse import BRONZE, GOLD, SILVER
from countylens.sources.tables import Tables
from countylens.streaming import counties, loans
from countylens.streaming.runner import Schedule, read_loan_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_loan,
    run_reference_query,
    write_files,
)


def make_stop_hook(failing_batch_id):
    def fail_on_batch(batch_id):
        if batch_id == failing_batch_id:
            raise RuntimeError("stopped by the test")

    return fail_on_batch


@pytest.fixture
def replay(spark, awkward, tmp_path):
    """Return a helper that streams all loans in two micro-batches, fails the second, and restarts from the checkpoint."""

    def run_with_restart(start_query):
        stream = read_loan_stream(spark, f"{awkward}/loans.parquet", files_per_batch=2)
        checkpoint = str(tmp_path / "progress")
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query(
                stream, Schedule(checkpoint, after_batch=make_stop_hook(1))
            ).awaitTermination()
        replayed_batch_ids = []
        start_query(
            stream, Schedule(checkpoint, after_batch=replayed_batch_ids.append)
        ).awaitTermination()
        assert replayed_batch_ids == [1]

    return run_with_restart


def test_county_totals_match_batch_after_restart(spark, awkward, warehouse, replay):
    table = warehouse.table(SILVER, "totals")
    states = Tables(spark, awkward)["state_crosswalk"]
    replay(
        lambda stream, schedule: counties.stream_county_totals(
            stream, states, table, schedule
        )
    )
    assert_same_rows(
        table.read(), run_reference_query(awkward, "county_loan_counts_and_totals")
    )


def test_latest_loans_match_batch_after_restart(awkward, warehouse, replay):
    current_loans = CurrentLoans(warehouse)
    expected = run_reference_query(awkward, "latest_loans")
    replay(
        lambda stream, schedule: loans.stream_latest_loans(
            stream, current_loans, schedule
        )
    )
    assert_same_rows(current_loans.read().select(expected.column_names), expected)


def test_weekly_approvals_match_batch_after_restart(awkward, warehouse, replay):
    table = warehouse.table(SILVER, "weekly")
    replay(
        lambda stream, schedule: loans.stream_weekly_approvals(stream, table, schedule)
    )
    assert_same_rows(table.read(), run_reference_query(awkward, "weekly_approvals"))


def test_regression_matches_batch_after_restart(spark, awkward, warehouse, replay):
    table = warehouse.table(GOLD, "coefficients")
    fit = fit_loan_size(spark, awkward)
    replay(lambda stream, schedule: loans.stream_regression(stream, table, schedule))
    assert_same_rows(
        table.read(),
        [(*row, fit.n) for row in zip(fit.terms, fit.coef, classical(fit).std_err)],
    )


def test_regression_adds_term_for_new_business_type_in_later_batch(
    spark, warehouse, tmp_path
):
    table = warehouse.table(GOLD, "coefficients")
    input_dir = Path(write_files(tmp_path / "feed", {}))
    loan_fields = [
        {"current_approval_amount": 5.0 + i, "jobs_reported": i, "term_months": i % 3}
        for i in range(1, 9)
    ]
    schedule = Schedule(str(tmp_path / "progress"))
    for business_type, indicators in (
        ("Corporation", []),
        ("Cooperative", ["type=Cooperative"]),
    ):
        pq.write_table(
            make_arrow_table(
                "loans",
                [
                    make_loan(1, business_type=business_type, **fields)
                    for fields in loan_fields
                ],
            ),
            input_dir / business_type,
        )
        loans.stream_regression(
            read_loan_stream(spark, str(input_dir)), table, schedule
        ).awaitTermination()
        assert {row.term for row in table.read().collect()} == {
            "intercept",
            "ln_jobs",
            "term_months",
            *indicators,
        }


def test_watched_files_are_ingested_exactly_once(warehouse, tmp_path):
    landing = Landing(str(tmp_path / "landing"))
    checkpoint = str(tmp_path / "progress")
    write_files(
        landing.folder("loans"),
        {"a+ b%20[1].csv": "LoanNumber\n1\n1\n2\n", "empty.csv": ""},
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        loans.watch_loan_files(
            warehouse, landing, Schedule(checkpoint, after_batch=make_stop_hook(0))
        ).awaitTermination()
    write_files(landing.folder("loans"), {"c 12:30.csv": "LoanNumber\n2\n"})
    for hidden_file in ("_d.csv", ".e.csv"):
        write_files(landing.folder("loans"), {hidden_file: "LoanNumber\n3\n"})
        loans.watch_loan_files(
            warehouse, landing, Schedule(checkpoint)
        ).awaitTermination()
    bronze_df = warehouse.read(BRONZE, "loans").select("filename", "loan_number")
    expected = [
        ("a+ b%20[1].csv", 1),
        ("a+ b%20[1].csv", 2),
        ("c 12:30.csv", 2),
        ("_d.csv", 3),
        (".e.csv", 3),
    ]
    assert_same_rows(bronze_df, expected)
