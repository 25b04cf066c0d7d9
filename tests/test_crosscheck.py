"""Cross-check jobs that can be expressed in SQL against their DuckDB reference queries."""

import pytest

from countylens.crosscheck import crosscheck_sql
from tests.support import run_reference_query

REPORTS_WITH_REFERENCE_SQL = """
    link_manifest pending_files county_bridge county_loan_totals county_demographics county_wages county_votes
    county_urbanicity county_features feature_completeness feature_preview feature_correlations loan_correlations
    pivot_party_votes loans_with_county county_lending_rates county_industry_mix sector_lending
    county_industry_lending loan_ols_by_lender loan_design_matrix unmatched_county_names loan_dollar_reconciliation
    county_source_coverage election_code_audit loan_quality_checks loan_double_counting loan_revisions
    lender_profile phantom_farm_lenders shared_addresses lending_pace_by_makeup merge_loan_batches
""".split()


@pytest.fixture(scope="module")
def report(start_reports, awkward):
    return start_reports(awkward, REPORTS_WITH_REFERENCE_SQL)


def test_unknown_query_raises_key_error_with_name():
    with pytest.raises(KeyError, match="no_such_job"):
        crosscheck_sql("no_such_job")
