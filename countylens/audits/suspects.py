"""Build a review queue of loans whose recipients may not be real businesses.

There are no labeled cases to train on, so the score is a rule-based scorecard: a weighted sum of risk indicators,
each between 0 and 1, that an examiner can verify individually. A high score warrants review but is not a finding.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.analysis.industry import (
    INDUSTRY_PREFIX,
    sector_payroll,
    explode_sector_prefixes,
)
from countylens.analysis.programme import IS_AT_CAP, FARM_PREFIX, PAYROLL_MONTHS
from countylens.audits.borrowers import (
    ADDRESS_KEY,
    find_shared_addresses,
    with_identity_keys,
)
from countylens.audits.lenders import LENDER_KEY, compute_excess_farm_loans
from countylens.audits.records import with_amount
from countylens.frames import run_concurrently
from countylens.operators.joins import Lookup, join_lookup
from countylens.operators.ordering import with_row_number
from countylens.operators.relational import deduplicate_by_key
from countylens.plans.matching import (
    PLACE_COLUMNS,
    build_fips_lookup,
    match_loan_places,
)
from countylens.sources.tables import Tables
from countylens.workspace import checkpoint


class RiskIndicator(NamedTuple):
    """A SQL ``measure`` whose contribution scales linearly from 0 at ``usual`` to the full ``weight`` at ``glaring``."""

    measure: str
    usual: float
    glaring: float
    weight: float

    def strength(self) -> str:
        """Return SQL for the indicator's strength, clamped to [0, 1]. A null measure scores 0."""
        return f"least(1D, greatest(0D, (({self.measure}) - {self.usual}D) / {self.glaring - self.usual}D))"


RISK_INDICATORS = {
    # Number of distinct borrower names at the same address.
    "crowded_address": RiskIndicator("borrowers", 2, 6, 0.30),
    # For farm loans, the z-score of the lender's farm loan count against the count expected from local rates.
    "phantom_farm_lender": RiskIndicator(
        f"IF(prefix = '{FARM_PREFIX}', farm_z, 0)", 2, 6, 0.20
    ),
    # The amount is at the programme's per-job cap; a stronger signal for a one-person business.
    "amount_at_cap": RiskIndicator(
        f"IF({IS_AT_CAP}, IF(jobs_reported = 1, 2, 1), 0)", 0, 2, 0.20
    ),
    # Z-score of the loan count in a county and sector against the count expected from its share of workplaces.
    "industry_out_of_place": RiskIndicator("industry_z", 2, 8, 0.10),
    # Share of the lender's loans with exactly this amount.
    "repeated_amount": RiskIndicator("same_amount_share", 0.01, 0.05, 0.10),
    # Ratio of the pay implied by the amount to the average pay in that county and sector.
    "implausible_pay": RiskIndicator(
        f"try_divide(amount * 12 / {PAYROLL_MONTHS}D, jobs_reported * local_pay)",
        2,
        6,
        0.10,
    ),
}

_MIN_REPEATS = 5
_DETAIL_COLUMNS = (
    "loan_number",
    "borrower_name",
    LENDER_KEY,
    "naics_code",
    "jobs_reported",
    "amount",
)
_OUTPUT_COLUMNS = (*_DETAIL_COLUMNS, "area_fips")


def _get_current_loans(tables: Tables) -> DataFrame:
    dedup_order = ["loaded_at", "filename"]
    loans = with_amount(tables["loans"]).select(
        *_DETAIL_COLUMNS,
        *dedup_order,
        *PLACE_COLUMNS,
        "borrower_address",
        "borrower_zip",
    )
    current = with_identity_keys(
        deduplicate_by_key(loans, ["loan_number"], dedup_order)
    )
    with_fips = join_lookup(
        current,
        match_loan_places(loans, build_fips_lookup(tables)),
        PLACE_COLUMNS,
        "left",
    )
    return with_fips.selectExpr(
        *_OUTPUT_COLUMNS,
        *PLACE_COLUMNS,
        *ADDRESS_KEY,
        "name_key",
        f"{INDUSTRY_PREFIX} AS prefix",
    )


def _compute_county_industry_stats(loans: DataFrame, tables: Tables) -> DataFrame:
    """Compute annual pay per job and the z-score of excess loans for each county and two-digit industry."""
    loan_counts = loans.groupBy("area_fips", "prefix").agg(F.expr("count(*) AS loans"))
    county_window = "OVER (PARTITION BY area_fips)"
    sectors = (
        explode_sector_prefixes(sector_payroll(tables))
        .join(loan_counts, ["area_fips", "prefix"], "left")
        .groupBy("area_fips", "sector", "wages", "jobs", "workplaces")
        .agg(F.expr("coalesce(sum(loans), 0) AS loans"))
        .selectExpr(
            "*",
            f"try_divide(workplaces, sum(workplaces) {county_window}) * sum(loans) {county_window} AS expected",
        )
    )
    # Loan uptake varies by sector; the squared overdispersion term keeps that from being significant in large counties.
    industry_z = (
        "(loans - expected) / sqrt(1 + abs(expected) + pow(0.25 * expected, 2))"
    )
    return (
        explode_sector_prefixes(sectors)
        .groupBy("area_fips", "prefix")
        .agg(
            F.expr("max(try_divide(wages, jobs)) AS local_pay"),
            F.expr(f"min({industry_z}) AS industry_z"),
        )
    )


def _find_repeated_amounts(loans: DataFrame) -> DataFrame:
    amount_counts = loans.groupBy(LENDER_KEY, "amount").agg(
        F.expr("count(*) AS repeats")
    )
    lender_counts = loans.groupBy(LENDER_KEY).agg(F.expr("count(*) AS loans"))
    return (
        join_lookup(
            amount_counts.filter(f"repeats >= {_MIN_REPEATS}"),
            lender_counts,
            [LENDER_KEY],
        )
        .selectExpr(LENDER_KEY, "amount", "repeats / loans AS same_amount_share")
        .filter(f"same_amount_share > {RISK_INDICATORS['repeated_amount'].usual}")
    )


def suspect_loan_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank the latest version of each loan for review, with a risk ``score`` from 0 to 1 and its ``reasons``.

    Post-approval outcomes, such as forgiveness or default, are excluded from the score.
    """
    tables = Tables(spark, source)
    loans = checkpoint(_get_current_loans(tables))
    lookups_by_join_key = {
        ADDRESS_KEY: find_shared_addresses(loans),
        (LENDER_KEY,): compute_excess_farm_loans(loans).selectExpr(
            LENDER_KEY, "z AS farm_z"
        ),
        (LENDER_KEY, "amount"): _find_repeated_amounts(loans),
        ("area_fips", "prefix"): _compute_county_industry_stats(loans, tables),
    }
    for join_keys, lookup in zip(
        lookups_by_join_key,
        run_concurrently(spark, Lookup.of, lookups_by_join_key.values()),
    ):
        loans = join_lookup(loans, lookup, join_keys, "left")

    score_expr = " + ".join(
        f"{indicator.weight}D * {name}" for name, indicator in RISK_INDICATORS.items()
    )
    reason_exprs = ", ".join(
        f"IF({name} > 0, '{name}', NULL)" for name in RISK_INDICATORS
    )
    strengths = loans.selectExpr(
        *_OUTPUT_COLUMNS,
        *(
            f"{indicator.strength()} AS {name}"
            for name, indicator in RISK_INDICATORS.items()
        ),
    )
    scored = strengths.selectExpr(
        *_OUTPUT_COLUMNS,
        f"rint(1e6 * ({score_expr})) / 1e6 AS score",
        f"concat_ws(', ', {reason_exprs}) AS reasons",
    )
    ranked, _ = with_row_number(
        scored, [F.desc("score"), F.desc("amount"), "loan_number"], "review_rank"
    )
    return ranked.select("review_rank", *_OUTPUT_COLUMNS, "score", "reasons")
