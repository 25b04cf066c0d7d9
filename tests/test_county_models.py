"""Test county name matching, the county models and their layers against hand-computed results."""

import pytest

from countylens.audits.coverage import (
    loan_dollar_reconciliation,
    unmatched_county_names,
)
from countylens.plans import counties, models
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_loan,
    to_tuples,
    write_source,
)

MATCHED_COUNTIES = [
    ("AL", "AUTAUGA", "Autauga County"),
    ("AL", "DE KALB", "DeKalb County"),
    ("LA", "ST TAMMANY", "St. Tammany Parish"),
    ("MO", "SAINTE GENEVIEVE", "Ste. Genevieve County"),
    ("MO", "SAINT LOUIS", "St. Louis County"),
    ("MO", "SAINT LOUIS CITY", "St. Louis city"),
    ("AK", "JUNEAU", "Juneau City and Borough"),
    ("AK", "ANCHORAGE", "Anchorage Municipality"),
    ("AK", "MATANUSKA SUSITNA", "Matanuska-Susitna Borough"),
    ("AK", "NOME", "Nome Census Area"),
    ("IA", "OBRIEN", "O'Brien County"),
    ("VA", "SALEM", "Salem city"),
    ("NJ", "SALEM", "Salem County"),
    ("SD", "PINE RIDGE", "Oglala Lakota County"),
    ("NM", "DONA ANA", "Doña Ana County"),
]
UNMATCHED_COUNTIES = [
    ("MN", "ST. LOUIS", "St. Louis County"),
    ("VA", "NORFOLK", "Norfolk city"),
    ("PR", "PONCE", "Ponce"),
]


def test_name_variants_match_census_counties(spark, tmp_path):
    cases = list(enumerate(MATCHED_COUNTIES + UNMATCHED_COUNTIES))
    source = write_source(
        tmp_path,
        loans=[
            make_loan(i, project_state=state, project_county_name=name)
            for i, (state, name, _) in cases
        ]
        * 2,
        state_crosswalk=[
            {"stusab": code, "state_name": code.title()}
            for code in {case[0] for _, case in cases}
        ],
        census_estimates=[
            {
                "state": 1,
                "county": i,
                "stname": state.title(),
                "ctyname": name,
                "year": year,
            }
            for i, (state, _, name) in cases
            for year in (11, 12)
        ],
    )
    expected = [
        (state.title(), *names, f"01{i:03}")
        for i, (state, *names) in enumerate(MATCHED_COUNTIES)
    ]
    assert_same_rows(models.county_bridge(spark, source), expected)
    unmatched_df = unmatched_county_names(spark, source).select(
        "match_key", "row_count", "suggestion", "distance"
    )
    assert_same_rows(
        unmatched_df,
        [("st.louis", 2, "St. Louis County", 4), ("norfolk", 2, "Norfolk city", 4)],
    )


def test_aggregates_votes_by_county_and_party(spark):
    vote_counts = [
        ("1001", "REPUBLICAN", 40),
        ("1001", "REPUBLICAN", 20),
        ("1001", "DEMOCRAT", 30),
        ("1001", "OTHER", 10),
    ]
    vote_counts += [("1001", "GREEN", 5), ("1001.0", "DEMOCRAT", 1), (None, "GREEN", 2)]
    rows = [
        dict(zip(("county_fips", "party", "candidatevotes"), values), year=2016)
        for values in vote_counts
    ]
    elections_df = spark.createDataFrame(
        make_arrow_table("election_results", [*rows, {**rows[0], "year": 2020}])
    )
    expected = [
        ("01001", 2016, 60, 30, 10, 100),
        ("01001", 2016, None, 1, None, None),
        (None, 2016, *[None] * 4),
    ]
    assert_same_rows(counties.votes(elections_df), expected)
    spliced_df = counties.votes(elections_df, splice_codes=True)
    assert_same_rows(spliced_df.select("area_fips"), [("10001",), ("101.0",), (None,)])


@pytest.fixture
def one_county(tmp_path):
    """Write inputs where DeKalb is in every source, with two spellings in the loans, and Lone has zero wages."""
    locations = [("AL", name) for name in ("DEKALB", "DE KALB", "LONE", "", None)] + [
        ("al", "DEKALB"),
        ("PR", "X"),
    ]
    census_defaults = {
        "year": 12,
        "agegrp": 0,
        "state": 1,
        "stname": "Alabama",
        "tot_pop": 10,
        "wa_male": 2,
        "wa_female": 3,
    }
    wage_defaults = {
        "own_code": 5,
        "industry_code": "10",
        "year": 2019,
        "annual_avg_emplvl": 0,
    }
    return write_source(
        tmp_path,
        loans=[
            make_loan(
                i,
                project_state=state,
                project_county_name=name,
                current_approval_amount=2.0**i,
            )
            for i, (state, name) in enumerate(locations)
        ],
        state_crosswalk=[
            {"stusab": "AL", "state_name": "Alabama"},
            {"stusab": "PR", "state_name": "Puerto Rico"},
        ],
        census_estimates=[
            {**census_defaults, "county": 49, "ctyname": "DeKalb County"},
            {**census_defaults, "county": 1, "ctyname": "Lone"},
        ],
        annual_wages=[
            {
                **wage_defaults,
                "area_fips": "1049",
                "total_annual_wages": 100,
                "oty_annual_avg_emplvl_chg": 1,
            },
            {**wage_defaults, "area_fips": "01001", "total_annual_wages": 0},
        ],
        election_results=[
            {"year": 2016, "county_fips": code} for code in ("1049.0", "01001")
        ],
        rural_urban_codes=[
            {"fips": 1049, "rucc_2013": 7},
            {"fips": 1001, "rucc_2013": 10},
        ],
    )


def test_each_name_variant_uses_total_county_wages(spark, one_county):
    expected = [
        (
            "DeKalb County",
            "Alabama",
            "suburban",
            amount,
            100,
            None,
            amount / 100,
            0.5,
            *[None] * 5,
        )
        for amount in (1.0, 2.0)
    ]
    assert_same_rows(models.county_features(spark, one_county), expected)


def test_reconciliation_accounts_for_all_loan_amounts(spark, one_county):
    actual = to_tuples(loan_dollar_reconciliation(spark, one_county))
    assert {
        outcome: (row_count, amount) for outcome, row_count, amount, _ in actual
    } == {
        "in_features": (2, 3.0),
        "missing_source": (1, 4.0),
        "unmatched_name": (1, 8.0),
        "no_county": (1, 16.0),
        "unknown_state": (1, 32.0),
        "territory": (1, 64.0),
    }
