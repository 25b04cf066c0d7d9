"""Helpers for moving small, bounded results between Spark and Python and running independent jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar, get_type_hints

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
_BATCH_BYTES = 4 << 20

_SQL_TYPES = {str: "STRING", int: "BIGINT", float: "DOUBLE"}


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to the Arrow schema in which tasks return rows."""
    return to_arrow_schema(StructType.fromDDL(schema))


def coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small Arrow tables into larger record batches to reduce per-batch overhead. Runs on executors."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of local rows. NaN and infinite values become null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, map(_finite_or_none, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def records_to_df(
    spark: SparkSession,
    record_type: type[tuple],
    records: Iterable[tuple],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame whose schema is derived from the named tuple ``record_type``.

    ``labels`` names any leading string columns; each record must start with their values.
    """
    fields = {**dict.fromkeys(labels, str), **get_type_hints(record_type)}
    return create_small_df(
        spark,
        records,
        ", ".join(f"{name} {_SQL_TYPES[hint]}" for name, hint in fields.items()),
    )


def _finite_or_none(value: Any) -> Any:
    return None if isinstance(value, float) and not math.isfinite(value) else value


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows, raising if there are more rather than truncating or running out of memory."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on each item in a thread pool so that the resulting Spark jobs share the cluster.

    Results preserve the order of ``items``. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
