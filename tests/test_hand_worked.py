"""Tests for reports against hand-computed results on small synthetic inputs, plus query plan checks."""

from datetime import UTC, date, datetime

import pytest

from countylens import workspace
from countylens.analysis import industry, lending, loan_size
from countylens.audits import lenders, records
from countylens.audits.second_loans import second_loan_audit
from countylens.sources.catalog_pages import pending_files
from tests.support import assert_same_rows, make_loan, write_source

LATER_LOAD_METADATA = {
    "filename": "second.csv",
    "loaded_at": datetime(2023, 2, 1, tzinfo=UTC),
}


def make_loan_with_amount(loan_number, amount, **overrides):
    return make_loan(loan_number, current_approval_amount=amount, **overrides)


def test_loan_revisions_with_a_loan_in_many_files(spark, many_tasks, tmp_path):
    rows = [
        make_loan_with_amount(1, 5.0),
        make_loan_with_amount(1, 7.0),
        make_loan_with_amount(1, 7.0, loan_status="Active", **LATER_LOAD_METADATA),
        make_loan_with_amount(2, 1.0),
    ]
    rows += [
        make_loan_with_amount(2, 1.0, **LATER_LOAD_METADATA),
        make_loan_with_amount(3, 9.0),
        *(
            make_loan_with_amount(4, float(i // 2), filename=f"{i:03}")
            for i in range(200)
        ),
    ]
    actual_df = records.loan_revisions(spark, write_source(tmp_path, loans=rows))
    expected = [(1, "second.csv", "first.csv", 7.0, 7.0, None, "Active", None, None)]
    expected += [
        (4, f"{i:03}", f"{i - 1:03}", i / 2 - 1, i / 2, *[None] * 4)
        for i in range(2, 200, 2)
    ]
    assert_same_rows(actual_df, expected)


def test_double_counting_preserves_precision_with_a_very_large_loan(spark, tmp_path):
    rows = [
        make_loan_with_amount(1, 1e18),
        make_loan_with_amount(2, 20.5),
        make_loan_with_amount(2, 3.0, **LATER_LOAD_METADATA),
    ]
    rows += [
        make_loan_with_amount(3, 4.0),
        make_loan_with_amount(3, 6.0, project_state="NM", **LATER_LOAD_METADATA),
    ]
    actual_df = records.loan_double_counting(spark, write_source(tmp_path, loans=rows))
    assert_same_rows(
        actual_df, [(None, 4, 2, 1e18, 1e18, 24.5), ("NM", 1, 1, 6.0, 6.0, 0.0)]
    )


def test_lender_profile(spark, tmp_path):
    location = {"project_state": "NM", "project_county_name": "OAK"}
    rows = [
        make_loan_with_amount(
            1,
            10.0,
            originating_lender_id=7,
            originating_lender="B",
            forgiveness_amount=1.0,
            **location,
        ),
        make_loan_with_amount(
            1, 20.0, originating_lender_id=7, originating_lender="B", **location
        ),
        make_loan_with_amount(
            2, 60.0, originating_lender_id=7, originating_lender="A", project_state="NM"
        ),
        make_loan_with_amount(3, float("nan"), originating_lender_id=7),
        make_loan_with_amount(4, 10.0),
    ]
    actual_df = lenders.lender_profile(spark, write_source(tmp_path, loans=rows))
    assert_same_rows(
        actual_df,
        [
            (7, "B", 4, 3, 1, 90.0, 20.0, 0.9, 0.25),
            (None, None, 1, 1, 0, 10.0, 10.0, 0.1, 0.0),
        ],
    )


def test_second_loans_match_the_latest_first_loan(spark, tmp_path):
    def make_draw(loan_number, method, day, amount, name="Oak & Co", zip_code="12345"):
        borrower = {
            "borrower_name": name,
            "borrower_zip": zip_code,
            "jobs_reported": loan_number,
        }
        return make_loan_with_amount(
            loan_number,
            amount,
            processing_method=method,
            date_approved=day and date(2021, 1, day),
            **borrower,
        )

    rows = [
        make_draw(1, "FIRST", 1, 1.0),
        make_draw(3, "FIRST", 5, 2.0),
        make_draw(2, "FIRST", 5, 4.0),
        make_draw(4, "FIRST", 9, 0.0),
    ]
    rows += [
        make_draw(5, "SECOND", 8, 6.0, "OAK CO.", "12345-1"),
        make_draw(6, "SECOND", 9, 1.0),
    ]
    rows += [
        make_draw(7, "SECOND", None, 1.0),
        make_draw(8, "FIRST", 1, 1.0, "?"),
        make_draw(9, "SECOND", 2, 1.0, "?"),
    ]
    expected = [
        (5, 3, 2, 3, 3, 1.5),
        (6, 4, 4, 0, 2, None),
        (7, 0, *[None] * 4),
        (9, 0, *[None] * 4),
    ]
    assert_same_rows(
        second_loan_audit(spark, write_source(tmp_path, loans=rows)), expected
    )


@pytest.fixture
def two_counties(tmp_path):
    def make_wage_record(area_fips, industry_code, year, wages, employment):
        measures = {
            "total_annual_wages": wages,
            "annual_avg_emplvl": employment,
            "oty_annual_avg_emplvl_chg": 0,
        }
        return {
            "area_fips": area_fips,
            "own_code": 5,
            "industry_code": industry_code,
            "year": year,
            "qtr": "A",
            **measures,
        }

    census_defaults = {
        "state": 35,
        "stname": "Mesa",
        "year": 12,
        "agegrp": 0,
        "tot_pop": 20,
    }
    loan_defaults = {"project_state": "NM", "jobs_reported": 2}
    return write_source(
        tmp_path,
        state_crosswalk=[{"state": 35, "stusab": "NM", "state_name": "Mesa"}],
        census_estimates=[
            census_defaults | {"county": county_code, "ctyname": name}
            for county_code, name in ((1, "Oak County"), (3, "Elm"))
        ],
        annual_wages=[
            *(
                make_wage_record("35001", *row)
                for row in [("10", 2019, 1000, 10), ("31-33", 2019, 300, 3)]
            ),
            *(
                make_wage_record("35001", "321000", *row)
                for row in [(2019, 200, 8), (2020, 100, 6)]
            ),
            *(
                make_wage_record("35003", *row)
                for row in [("10", 2019, 500, 5), ("23", 2019, 100, 1)]
            ),
        ],
        loans=[
            make_loan_with_amount(
                1, 10.0, project_county_name="OAK", naics_code="321000", **loan_defaults
            ),
            make_loan_with_amount(
                2, 20.0, project_county_name="Oak", naics_code="321000", **loan_defaults
            ),
            make_loan_with_amount(
                3, 70.0, project_county_name="OAK", naics_code="999000", **loan_defaults
            ),
            make_loan_with_amount(
                4,
                5.0,
                project_county_name="NOWHERE",
                naics_code="321000",
                **loan_defaults,
            ),
        ],
    )


def test_county_lending_rates(spark, two_counties):
    expected = [
        ("35001", 3, 100.0, 1000, 0.1, 5.0, 1),
        ("35003", 0, 0.0, 500, 0.0, 0.0, 2),
    ]
    assert_same_rows(lending.county_lending_rates(spark, two_counties), expected)


def test_county_industry_lending(spark, two_counties):
    expected = [("35001", "321000", 2, 30.0, 4, 200, 8, 6, 0.15, 0.5, -0.25)]
    expected += [("35001", "999000", 1, 70.0, 2, *[None] * 6)]
    assert_same_rows(industry.county_industry_lending(spark, two_counties), expected)


def test_sector_lending(spark, two_counties):
    sectors = [
        ("31-33", 2, 30.0, 300, 0.1),
        ("23", 0, 0.0, 100, 0.0),
        ("ALL", 2, 30.0, 400, 0.075),
    ]
    expected = [(state, *sector) for state in ("35", "ALL") for sector in sectors]
    assert_same_rows(industry.sector_lending(spark, two_counties), expected)


def test_pending_files(spark, tmp_path):
    html = "".join(
        f"<a href='/{i}' title='{name}.csv'>"
        for i, name in enumerate(["first", "here", "away", "away"])
    )
    pages = [{"page_id": 1, "url": "https://data.example/list", "html": html}]
    source = write_source(
        tmp_path,
        catalog_pages=pages,
        loans=[make_loan(1)],
        loan_files=[{"filename": "here.csv"}],
    )
    expected = [("here.csv", "https://data.example/1/download/here.csv", 1, True)]
    expected += [("away.csv", "https://data.example/2/download/away.csv", 2, False)]
    assert_same_rows(pending_files(spark, source), expected)


@pytest.fixture
def plans_of(spark):
    """Return a helper that runs a job and returns the physical plan of every query it executed."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_plans(job):
        spark.range(1).count()
        baseline_id = get_latest_execution_id()
        job()
        return [
            status_store.execution(execution_id).get().physicalPlanDescription()
            for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1)
        ]

    return capture_plans


def count_loan_scans(plans):
    return sum(
        line.startswith("Location:") and "loans" in line
        for plan in plans
        for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "report", [records.loan_revisions, loan_size.loan_durbin_watson]
)
def test_skew_prone_reports_avoid_window_functions(spark, data_root, plans_of, report):
    plans = plans_of(lambda: report(spark, str(data_root / "sf0.001")).collect())
    assert plans and not any("Window" in plan for plan in plans)


def test_county_names_are_normalized_per_location_not_per_loan(spark, sample, plans_of):
    assert (
        "regexp" not in plans_of(lending.loans_with_county(spark, sample).collect)[-1]
    )


def test_job_outputs_are_outside_the_checkpoint_directory(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        not in workspace.Outputs(spark, "job").folder
    )
