"""Column name normalization, type parsing and type inference for raw input files."""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens import sqltext

# Strings that represent a missing value in source files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("empty", "bigint", "double", "string")

_INTEGER = "[+-]?[0-9]+"
_WHOLE_NUMBER = "[+-]?([0-9]+([.]0*)?|[.]0+)"
_DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
_SCIENTIFIC = _DECIMAL + "([eE][+-]?[0-9]+)?"
_DATE = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(header: str) -> str:
    """``LoanNumber``, ``NAICSCode`` and ``Franchise Name`` as ``loan_number``, ``naics_code``, ``franchise_name``."""
    return re.sub(r"[^A-Za-z0-9]+", "_", _CAMEL_CASE_BOUNDARY.sub("_", header)).lower()


def _normalize_headers(
    headers: Sequence[str], known: Container[str], rename: Callable[[str], str]
) -> Iterator[str]:
    for position, header in enumerate(headers, start=1):
        yield (
            header.lower()
            if header.lower() in known
            else rename(header) or f"unnamed_{position}"
        )


def column_names(
    headers: Sequence[str],
    source: str,
    known: Container[str] = (),
    rename: Callable[[str], str] = snake_case,
) -> list[str]:
    """Normalize ``headers`` with ``rename``, raising on collisions. ``known`` names match case-insensitively."""
    seen: dict[str, str] = {}
    for header, name in zip(headers, _normalize_headers(headers, known, rename)):
        if name in seen:
            raise ValueError(
                f"{source}: headers {seen[name]!r} and {header!r} both name the column {name!r}"
            )
        seen[name] = header
    return list(seen)


def distinct_column_names(
    headers: Sequence[str], known: Container[str] = ()
) -> list[str]:
    """Convert ``headers`` to unique snake_case names, suffixing duplicates with their position."""
    names: dict[str, None] = {}
    for position, name in enumerate(
        _normalize_headers(headers, known, snake_case), start=1
    ):
        while name in names:
            name = f"{name}_{position}"
        names[name] = None
    return list(names)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case."""
    return df.toDF(*column_names(df.columns, "DataFrame"))


def _matches(field: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"{field} RLIKE {sqltext.string(anchored_pattern)}"


def _is_present_sql(field: str) -> str:
    return f"NOT array_contains(array({', '.join(map(sqltext.string, NULL_TOKENS))}), {field})"


def parse_field(name: str, data_type: str, lenient: bool = False) -> Column:
    """Parse the string column ``name`` as a string, bigint, double or date (MM/DD/YYYY), keeping its name.

    Null tokens and malformed values become null. Whitespace is not trimmed. With ``lenient``, a bigint
    may also be written as 3.0 and a double as 1e3.
    """
    field = sqltext.identifier(name)
    iso_date = f"concat_ws('-', substr({field}, 7), substr({field}, 1, 2), substr({field}, 4, 2))"
    as_bigint = f"coalesce(try_cast({field} AS BIGINT), try_cast(try_cast({field} AS DECIMAL(19)) AS BIGINT))"
    is_valid, value = {
        "string": (_is_present_sql(field), field),
        "bigint": (
            (_matches(field, _WHOLE_NUMBER), as_bigint)
            if lenient
            else (_matches(field, _INTEGER), field)
        ),
        "double": (_matches(field, _SCIENTIFIC if lenient else _DECIMAL), field),
        "date": (_matches(field, _DATE), iso_date),
    }[data_type]
    return F.expr(f"IF({is_valid}, try_cast({value} AS {data_type}), NULL) AS {field}")


def infer_type_index(name: str) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits each value of the string column ``name``."""
    field = sqltext.identifier(name)
    return F.expr(f"""CASE WHEN {field} IS NULL OR NOT ({_is_present_sql(field)}) THEN 0
                 WHEN {_matches(field, _INTEGER)} AND try_cast({field} AS BIGINT) IS NOT NULL THEN 1
                 WHEN {_matches(field, _SCIENTIFIC)} THEN 2
                 ELSE 3 END""")
