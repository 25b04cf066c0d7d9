"""Uniformly shuffle a table of any size into shards, using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second shuffles each
bucket with Fisher-Yates and writes it. The concatenated buckets form a uniform permutation (Rao 1961,
Sandelius 1962), and each shard is a contiguous range of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens import sqltext
from countylens.llm.batches import lengths_to_offsets
from countylens.llm.documents import row_as_struct
from countylens.operators.joins import Lookup, join_lookup, row_size_sql
from countylens.operators.ordering import with_row_number

BUCKET_BYTES = 48 << 20
_BUCKETS_PER_SHARD = 4
_WRITE_BYTES = 4 << 20


def shuffle_into_shards(
    df: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    key: str = "doc_id",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``df`` in random order to ``path/shard=N`` and return the written records.

    Each record has a ``shard``, a ``slot`` within it (zero-based, contiguous, in file order) and the input columns
    nested in the ``row`` struct to avoid name collisions. Shard row counts differ by at most one. The order depends
    only on the data and the arguments, not on the input partitioning. Rows with a duplicate or null ``key`` are
    all kept and distributed as evenly as other rows. An empty table produces no shards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = df.sparkSession
    total_bytes = df.agg(
        F.expr(f"coalesce(sum({row_size_sql(df.schema)}), 0)")
    ).first()[0]
    num_buckets = max(-(-total_bytes // bucket_bytes), _BUCKETS_PER_SHARD * shards)
    bucketed = _with_shuffle_key(df, key, seed).selectExpr(
        "row", "draw", f"int(pmod(draw, {num_buckets})) AS bucket"
    )

    bucket_counts = bucketed.groupBy("bucket").count().toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_starts = spark.sparkContext.broadcast(
        lengths_to_offsets(counts)
    )  # Only eight bytes per task.
    shard_starts = np.array(
        [int(counts.sum()) * shard // shards for shard in range(shards)]
    )

    def shuffle_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        bucket = pa.concat_batches(batches)
        batches.clear()
        bucket_id = bucket["bucket"][0].as_py()
        # Sort by the shuffle key so the result is independent of arrival order. NumPy's shuffle is Fisher-Yates.
        order = np.argsort(bucket["draw"].to_numpy())
        np.random.default_rng([seed % (1 << 64), bucket_id]).shuffle(order)
        positions = bucket_starts.value[bucket_id] + np.arange(len(order))
        for chunk in np.array_split(
            np.arange(len(order)), min(len(order), -(-bucket.nbytes // _WRITE_BYTES))
        ):
            shard = (
                np.searchsorted(shard_starts, positions[chunk], "right").astype(
                    np.int32
                )
                - 1
            )
            slot = positions[chunk] - shard_starts[shard]
            yield pa.record_batch(
                {"row": bucket["row"].take(order[chunk]), "slot": slot, "shard": shard}
            )

    schema = bucketed.selectExpr("row", "0L AS slot", "0 AS shard").schema
    shuffled = bucketed.repartitionById(num_buckets, "bucket").mapInArrow(
        shuffle_bucket, schema
    )
    shuffled.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return spark.read.schema(schema).parquet(path)


def _with_shuffle_key(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Return each ``row`` with its own pseudorandom shuffle key, ``draw``. For unique keys, only ``key`` is hashed."""
    hashed = df.select(
        row_as_struct(df),
        F.xxhash64(F.lit(seed), sqltext.identifier(key)).alias("draw"),
    )
    duplicate_hashes = Lookup.of(
        hashed.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if not duplicate_hashes.size:
        return hashed
    colliding = join_lookup(hashed, duplicate_hashes, ["draw"], "left_semi").withColumn(
        "content", F.xxhash64(F.to_json("row"))
    )
    numbered, _ = with_row_number(colliding, ["draw", "content"])
    rehashed = numbered.select("row", F.xxhash64("draw", "position").alias("draw"))
    return join_lookup(hashed, duplicate_hashes, ["draw"], "left_anti").unionByName(
        rehashed
    )
