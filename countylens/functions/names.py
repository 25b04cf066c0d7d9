"""Name normalization for building join keys that tolerate spelling variations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from countylens.functions.numbers import column


class NameOverride(NamedTuple):
    """A mapping from a reported name to its canonical name, optionally limited to one state."""

    reported: str
    meant: str
    state: str | None = None


# County names in the loan data that the general normalization rules cannot match to a census name.
COUNTY_OVERRIDES = (
    NameOverride("BRISTOL", "BRISTOL city", "VA"),
    NameOverride("RADFORD", "RADFORD city", "VA"),
    NameOverride("EMPORIA", "EMPORIA city", "VA"),
    NameOverride("SALEM", "SALEM city", "VA"),
    NameOverride("PINE RIDGE", "OGLALA LAKOTA", "SD"),
    NameOverride("DONA ANA", "Doña Ana"),
)

# Suffixes that appear in census names but not in the loan data. "city" is excluded
# because it distinguishes an independent city from the county of the same name.
COUNTY_SUFFIXES = (
    "County",
    "Parish",
    "City and Borough",
    "Borough",
    "Municipality",
    "Census Area",
)

# Spelling variants of "Saint" in the loan and census data.
REPORTED_SAINT_PATTERN = r"^ST |^SAINTE"
OFFICIAL_SAINT_PATTERN = r"St\. |Ste\. |^St "

# Characters ignored when comparing county names.
IGNORED_NAME_CHARS = " -'"


def apply_name_overrides(
    name: Column | str, state: Column | str, overrides: Iterable[NameOverride]
) -> Column:
    """Apply the first override that matches the name exactly, leaving unmatched names unchanged."""
    name, state = column(name), column(state)
    replacements = []
    for rule in overrides:
        is_match = name == rule.reported
        replacements.append(
            F.when(
                is_match if rule.state is None else is_match & (state == rule.state),
                rule.meant,
            )
        )
    return F.coalesce(*replacements, name)


def regex_replace_first(text: Column | str, pattern: str, replacement: str) -> Column:
    """Replace the first case-insensitive match of ``pattern`` with a literal string."""
    escaped = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(
        text, rf"(?isu)\A(?<before>.*?)(?:{pattern})", "${before}" + escaped
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove spaces, hyphens and apostrophes. Periods and accents are preserved."""
    return F.lower(reduce(F.replace, map(F.lit, IGNORED_NAME_CHARS), name))


def reported_county_key(
    name: Column | str,
    state: Column | str,
    overrides: Iterable[NameOverride] = COUNTY_OVERRIDES,
) -> Column:
    """Build the join key for a county name reported on a loan, given its two-letter state code."""
    return normalize_name(
        regex_replace_first(
            apply_name_overrides(name, state, overrides),
            REPORTED_SAINT_PATTERN,
            "SAINT",
        )
    )


def official_county_key(name: Column | str) -> Column:
    """Build the join key for a census county name."""
    base_name = regex_replace_first(
        name, "|".join(f" {suffix}" for suffix in COUNTY_SUFFIXES), ""
    )
    return normalize_name(
        regex_replace_first(base_name, OFFICIAL_SAINT_PATTERN, "SAINT")
    )


def identity_key(text: Column | str) -> Column:
    """Normalize a borrower name or address to uppercase ASCII alphanumerics. Null becomes an empty string."""
    # Java's Alnum class is ASCII-only and several times faster than the equivalent character ranges.
    return F.coalesce(F.upper(F.regexp_replace(text, r"\P{Alnum}+", "")), F.lit(""))
