"""Column functions for fixed-width FIPS codes and categorical codes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from countylens.functions.numbers import column

STATE_WIDTH = 2
COUNTY_WIDTH = 3
FIPS_WIDTH = STATE_WIDTH + COUNTY_WIDTH


def zero_pad_code(code: Column | str, width: int = FIPS_WIDTH) -> Column:
    """Cast a code to a string of exactly ``width`` characters, left-padding with zeros or truncating on the right."""
    return F.lpad(column(code).cast("string"), width, "0")


def compose_fips(state: Column | str, county: Column | str) -> Column:
    """Build a five-character FIPS code from state and county numbers. Return null if either is null."""
    return F.concat(
        zero_pad_code(state, STATE_WIDTH), zero_pad_code(county, COUNTY_WIDTH)
    )


def state_code(area_fips: Column | str) -> Column:
    """Extract the state prefix of a county FIPS code."""
    return F.substring(area_fips, 1, STATE_WIDTH)


def restore_code(code: Column | str) -> Column:
    """Normalize a county FIPS code that may have been cast to a number: 01001, 1001 and 1001.0 all become 01001.

    Any other format returns null.
    """
    digits = F.regexp_extract(code, r"\A([0-9]{1,5})(?:\.0)?\z", 1)
    return zero_pad_code(F.nullif(digits, F.lit("")))


def splice_code(code: Column | str) -> Column:
    """Build a FIPS code from the first two and last three characters. Only correct for five-character input."""
    return zero_pad_code(F.concat(state_code(code), F.right(code, F.lit(COUNTY_WIDTH))))


def case_bucket(code: Column | str, buckets: Mapping[str, Iterable[object]]) -> Column:
    """Return the label of the first bucket that contains the code, or null if none does."""
    code = column(code)
    return F.coalesce(
        *(F.when(code.isin(list(members)), label) for label, members in buckets.items())
    )
