"""Tests for column functions against hand-computed values."""

import math
from datetime import date

import pytest

from countylens import sqltext
from countylens.functions import codes, fields, links, names, numbers


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input (a value or tuple) to its expected output."""

    def assert_outputs(expression, schema, expected):
        inputs = [value if isinstance(value, tuple) else (value,) for value in expected]
        actual = [
            row[0]
            for row in spark.createDataFrame(inputs, schema)
            .select(expression)
            .collect()
        ]
        assert dict(zip(expected, actual)) == expected

    return assert_outputs


def test_codes_are_padded_or_truncated(check):
    check(
        codes.zero_pad_code("a"),
        "a BIGINT",
        {1001: "01001", 1234567: "12345", None: None},
    )
    check(
        codes.compose_fips("a", "b"),
        "a BIGINT, b BIGINT",
        {(1, 1): "01001", (123, 4567): "12456", (1, None): None},
    )


def test_restore_code_handles_inputs_that_splice_code_corrupts(check):
    valid_cases = {"01001": "01001", "1001": "01001", "1001.0": "01001"}
    invalid_cases = dict.fromkeys([" 1001", "1001\n", "123456", "1.00", "", None])
    check(codes.restore_code("a"), "a STRING", valid_cases | invalid_cases)
    check(
        codes.splice_code("a"),
        "a STRING",
        {"01001": "01001", "1001": "10001", "1001.0": "101.0", "7": "00077"},
    )


def test_case_bucket(check):
    buckets = {"low": (1, 2), "high": (2, 3)}
    check(
        codes.case_bucket("a", buckets),
        "a INT",
        {1: "low", 2: "low", 3: "high", 4: None, None: None},
    )


def test_undefined_arithmetic_is_null(check):
    undefined = dict.fromkeys([math.nan, math.inf, -math.inf, None])
    check(numbers.finite_or_null("a"), "a DOUBLE", {-1.5: -1.5, **undefined})
    check(
        numbers.log_transform("a"),
        "a DOUBLE",
        {1.0: 0.0, 0.0: None, -1.0: None, **undefined},
    )
    check(numbers.sum_columns("a", "b"), "a INT, b INT", {(1, 2): 3, (1, None): None})
    check(numbers.ratio("a", "b"), "a INT, b INT", {(1, 2): 0.5, (1, 0): None})


def test_ratio_rounds_half_away_from_zero(check):
    expected = {
        (201, 200): 1.01,
        (201, -200): -1.01,
        (10**6, 30): 33333.33,
        (2**63 - 1, 1): 2.0**63,
        (1, 0): None,
    }
    check(numbers.ratio("a", "b", digits=2), "a BIGINT, b BIGINT", expected)


def test_only_the_first_match_is_replaced(check):
    check(
        names.regex_replace_first("a", "ab", "1$"),
        "a STRING",
        {"x\nAB ab": "x\n1$ ab", "x": "x", None: None},
    )


def test_official_county_key(check):
    expected = {
        "Juneau City and Borough": "juneau",
        "Lake County Parish": "lakeparish",
        "Port St. Ann St. Paul County": "portsaintannst.paul",
        "East St Paul County": "eaststpaul",
        "DOÑA ANA COUNTY": "doñaana",
    }
    check(names.official_county_key("a"), "a STRING", expected)


def test_reported_county_key(check):
    expected = {
        ("SALEM", "VA"): "salemcity",
        ("Salem", "VA"): "salem",
        ("SALEM", None): "salem",
        ("DONA ANA", None): "doñaana",
        ("st st ann", "MO"): "saintstann",
        ("STARK\t", "OH"): "stark\t",
        (None, "VA"): None,
    }
    check(names.reported_county_key("a", "b"), "a STRING, b STRING", expected)


def test_identity_key(check):
    check(
        names.identity_key("a"),
        "a STRING",
        {"12 Elm-st.": "12ELMST", "Café ß": "CAF", " - ": "", None: ""},
    )


def test_path_basename(check):
    check(
        links.path_basename("a", "[0-9]{5}"),
        "a STRING",
        {"12345/a.csv": None, "x/01001.csv": "01001.csv"},
    )


def test_headers_are_normalized_to_snake_case(spark):
    headers = [
        "LoanNumber",
        "NAICSCode",
        "PAYROLL_PROCEED",
        "Franchise Name",
        "LenderID",
        "Zip5Code",
        "a.-b",
        "",
    ]
    renamed_df = fields.normalize_column_names(
        spark.range(1).selectExpr(*["id"] * len(headers)).toDF(*headers)
    )
    expected = "loan_number naics_code payroll_proceed franchise_name lender_id zip5_code a_b unnamed_8"
    assert renamed_df.columns == expected.split()
    assert fields.column_names(
        ["CandidateVotes"], "file", known={"candidatevotes"}
    ) == ["candidatevotes"]


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        ("string", {" NA": " NA", "007": "007", "null": "null"}, []),
        (
            "bigint",
            {"007": 7, "-3": -3, "+4": 4},
            [" 1", "1\n", "1.5", "9" * 20, "1e3"],
        ),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "2.": 2.0},
            ["$1,200.00", "inf", "1e3", "1d", "withheld"],
        ),
        (
            "date",
            {"02/29/2020": date(2020, 2, 29)},
            ["02/29/2021", "2/3/2020", "2020-02-03"],
        ),
    ],
)
def test_fields_are_parsed_strictly(check, data_type, accepted, refused):
    null_cases = dict.fromkeys([*refused, *fields.NULL_TOKENS, None])
    check(fields.parse_field("a", data_type), "a STRING", accepted | null_cases)


def test_sql_literals_round_trip(spark):
    text = "it's \\n ${spark.master} `%_\" ñ\n"
    assert tuple(
        spark.sql(f"SELECT {sqltext.string(text)}, 1 -{sqltext.double(-1e-3)}").first()
    ) == (text, 1.001)
