"""Tests for invariants shared by all reports: empty tables are handled, and plans stay parallel and JVM-only."""

import contextlib
import io
import re

import pytest
from countylens.reports import available_reports


def get_report_plan(spark, source, report_name):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        available_reports()[report_name](spark, source).explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize(
    "name",
    """county_features county_lending_rates county_industry_lending sector_lending link_manifest loans_with_county
       loan_residuals loan_revisions loan_double_counting phantom_farm_lenders unmatched_county_names""".split(),
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, sample, name):
    # Strip HTML entities: one plan embeds a lookup table with names like &LeftArrow; that would match "Arrow".
    plan = re.sub(r"&\w+;", "", get_report_plan(spark, sample, name))
    assert not re.findall("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_county_features_scans_loans_once_with_column_pruning_and_filter_pushdown(
    spark, sample
):
    plan = get_report_plan(spark, sample, "county_features")
    read_schemas = re.findall(r"ReadSchema: struct<(.*project_state.*)>", plan)
    assert read_schemas == [
        "project_state:string,project_county_name:string,current_approval_amount:double"
    ]
    assert all(
        f"EqualTo({predicate})" in plan
        for predicate in ("year,12", "year,2016", "year,2019", "industry_code,10")
    )
