"""Helpers for building small test inputs and comparing results."""

import io
import math
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from countylens.crosscheck import crosscheck_sql
from countylens.sources.schemas import TABLE_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def make_loan(number, **fields):
    """Return a synthetic loan row with default load metadata and the given fields."""
    return {
        "loan_number": number,
        "filename": "first.csv",
        "loaded_at": datetime(2023, 1, 2, tzinfo=UTC),
        **fields,
    }


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dict rows using the schema of the named input table."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_COLUMNS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_source(directory, **tables):
    """Write every input table as Parquet and return the directory. Unspecified tables are empty."""
    for table_name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(directory) / f"{table_name}.parquet",
        )
    return str(directory)


def write_files(directory, contents):
    """Write files from a mapping of filename to text or bytes and return the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for filename, content in contents.items():
        (Path(directory) / filename).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def connect_duckdb(source_dir):
    """Return a DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_reference_query(source_dir, query_name):
    """Run the named reference query in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(source_dir).sql(crosscheck_sql(query_name)).to_arrow_table()


def to_tuples(result):
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row):
    exact_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, (float, list))
    ]
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    return exact_key, [
        f"{item + 0.0:.5e}" if isinstance(item, float) else "" for item in flattened
    ]


def _is_close(left, right, relative, absolute):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, relative, absolute) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=relative, abs_tol=absolute)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, relative=1e-8, absolute=1e-10):
    """Assert that both results have the same rows, including duplicates, in any order and within float tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:8]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, relative, absolute
        ), f"{actual_row} instead of {expected_row}"
