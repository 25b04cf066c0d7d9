"""Join a large table to a derived lookup table whose size Spark's planner cannot estimate in advance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from countylens import sqltext
from countylens.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_TASK = 200


def row_size_sql(schema: StructType) -> str:
    """Return a SQL expression that conservatively estimates a row's in-memory size in bytes."""

    def field_size_sql(field: StructField) -> str:
        name = sqltext.identifier(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            return f"coalesce(octet_length({name}), 0) + 16"
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            return f"8 * coalesce(octet_length(CAST({name} AS STRING)), 0) + 16"
        return "8"

    return " + ".join(["16L", *map(field_size_sql, schema)])


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its estimated size in bytes, reusable across joins."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Checkpoint ``rows`` and estimate their size in the same pass."""
        checkpointed, metrics = checkpoint_with_metrics(
            rows, size=f"coalesce(sum({row_size_sql(rows.schema)}), 0)"
        )
        return cls(checkpointed, metrics["size"])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``facts`` to a lookup with few rows per key, using an inner, left, semi or anti join.

    A small lookup is broadcast to avoid shuffling ``facts``. Otherwise both sides are shuffled, and hot keys
    are salted to spread their rows across as many tasks as needed.
    """
    if not isinstance(lookup, Lookup):
        lookup = Lookup.of(lookup)
    if lookup.is_small:
        return facts.join(lookup.hinted(), list(keys), how)
    return salted_join(facts, lookup.rows, keys, how)


def filter_frequent_keys(
    rows: DataFrame, keys: Sequence[str], min_count: int
) -> DataFrame:
    """Keep rows whose key occurs at least ``min_count`` times, as a pre-filter for an expensive aggregation.

    Only 8-byte key hashes are shuffled. Hash collisions can cause rare false positives, but never false negatives.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    frequent_hashes = (
        hashed.groupBy("_hash").count().filter(f"count >= {min_count}").select("_hash")
    )
    return join_lookup(hashed, frequent_hashes, ["_hash"], "left_semi").drop("_hash")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a shuffle join that salts hot keys in ``facts`` and replicates their ``lookup`` rows per salt value.

    Hot keys are detected by sampling. The sample only affects how work is distributed, not the join result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    key_types = dict(facts.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(key_types[key]) for key in keys))
    hot_keys = checkpoint(
        facts.sample(fraction, seed=0)
        .groupBy(key_hash.alias("_key"))
        .agg(
            F.ceil(F.count("*") / (fraction * rows_per_task))
            .cast("int")
            .alias("_parts")
        )
        .filter("_parts > 1")
        .orderBy(F.desc("_parts"))
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = rows.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", F.expr(salt_sql)).drop(
            "_key", "_parts"
        )

    # Salt by input partition id: it spreads even identical rows and is deterministic across task retries.
    left = add_salt(facts, "pmod(spark_partition_id(), coalesce(_parts, 1))")
    right = add_salt(lookup, "explode(sequence(0, coalesce(_parts, 1) - 1))")
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")
