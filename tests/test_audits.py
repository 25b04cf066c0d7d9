"""Test borrower networks, quarantining and the review queue. Names and addresses are synthetic."""

import re

import pandas as pd
import pyarrow.parquet as pq

from countylens.audits.borrowers import borrower_networks
from countylens.audits.records import loan_quality_checks
from countylens.audits.suspects import suspect_loan_ranking
from tests import brute_force
from tests.support import assert_same_rows, make_loan, to_tuples, write_source


def test_borrower_networks_match_brute_force_connected_components(spark, awkward):
    def normalize(text):
        return re.sub("[^A-Za-z0-9]", "", text or "").upper() or None

    first_loan_by_key, edges = {}, []
    for row in pq.read_table(f"{awkward}/loans.parquet").to_pylist():
        loan_number, zip_code = row["loan_number"], row["borrower_zip"]
        address_key = (
            "address",
            normalize(row["borrower_address"]),
            zip_code and zip_code[:5],
        )
        name_key = ("name", normalize(row["borrower_name"]), row["project_state"])
        match_keys = [
            key for key in (address_key, name_key, (loan_number,)) if None not in key
        ]
        edges += [
            (loan_number, first_loan_by_key.setdefault(key, loan_number))
            for key in match_keys
        ]
    expected = [
        (loan_number, network[0], len(network))
        for network in brute_force.components(edges)
        for loan_number in network
    ]
    assert_same_rows(borrower_networks(spark, awkward), expected)


def test_quarantined_and_passed_rows_reconcile_with_input(spark, sample, tmp_path):
    failure_counts = {
        rule: count
        for rule, count, *_ in to_tuples(
            loan_quality_checks(spark, sample, str(tmp_path))
        )
    }
    output_dir = next(tmp_path.glob("*/loans"))
    input_pdf = pd.read_parquet(f"{sample}/loans.parquet")
    passed_pdf, quarantined_pdf = (
        pd.read_parquet(output_dir / f"verdict={verdict}")
        for verdict in ("passed", "quarantined")
    )
    assert sorted([*passed_pdf.loan_number, *quarantined_pdf.loan_number]) == sorted(
        input_pdf.loan_number
    )
    assert failure_counts == {
        **quarantined_pdf.broken_rules.explode().value_counts(),
        "any": len(quarantined_pdf),
    }


def test_injected_fraud_ring_ranks_first_in_review_queue(spark, tmp_path):
    location = {
        "project_state": "VA",
        "project_county_name": "SALEM",
        "borrower_zip": "00000",
    }

    def make_borrower_loan(loan_number, address, lender_id, naics_code, jobs, amount):
        fields = {
            "originating_lender_id": lender_id,
            "naics_code": naics_code,
            "jobs_reported": jobs,
            **location,
        }
        fields |= {"borrower_name": f"Firm {loan_number}", "borrower_address": address}
        return make_loan(loan_number, current_approval_amount=amount, **fields)

    naics_codes = ["722000" if i % 21 else "111000" for i in range(300)]
    legitimate = [
        make_borrower_loan(i, f"{i} Main St", i % 5, code, 4, 9000.0 + i)
        for i, code in enumerate(naics_codes)
    ]
    fraud_ring = [
        make_borrower_loan(1000 + i, "1 Field Rd" + "." * i, 99, "111000", 1, 20833.0)
        for i in range(8)
    ]
    queue_pdf = suspect_loan_ranking(
        spark,
        write_source(
            tmp_path, loans=[*legitimate, *fraud_ring, *fraud_ring, make_loan(5000)]
        ),
    ).toPandas()
    queue_pdf = queue_pdf.sort_values("review_rank")
    assert list(queue_pdf.review_rank) == list(range(1, 310))
    assert list(queue_pdf.loan_number[:8]) == list(range(1000, 1008))
    assert set(queue_pdf.reasons[:8]) == {
        "crowded_address, phantom_farm_lender, amount_at_cap, repeated_amount"
    }
    assert set(queue_pdf.score[8:]) == {0.0}


def test_top_ranked_loans_have_low_forgiveness_rate_without_label_leakage(
    spark, sample
):
    is_forgiven = (
        pd.read_parquet(f"{sample}/loans.parquet")
        .groupby("loan_number")
        .forgiveness_amount.max()
        > 0
    )
    queue_pdf = (
        suspect_loan_ranking(spark, sample).toPandas().sort_values("review_rank")
    )
    assert sorted(queue_pdf.loan_number) == list(is_forgiven.index)
    assert queue_pdf.score.is_monotonic_decreasing
    assert (
        is_forgiven[queue_pdf.loan_number[: len(queue_pdf) // 100]].mean()
        < is_forgiven.mean() / 3
    )
