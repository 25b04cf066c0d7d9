"""Test that the external shuffle preserves all rows, balances shards and gives a reproducible random order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from countylens.llm.sharding import shuffle_into_shards
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    collect_id_text_pairs,
    random_text,
)

ROWS = (
    [(1000 + i, random_text(5, i)) for i in range(1200)]
    + [(5, "one hot row")] * 600
    + edge_case_rows()
)


def collect_in_shard_order(sharded_df):
    return [
        tuple(row)
        for row in sharded_df.orderBy("shard", "slot")
        .select("row.doc_id", "row.text")
        .collect()
    ]


def test_shards_are_balanced_random_and_reproducible(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    sharded_df = shuffle_into_shards(
        docs_df, str(tmp_path / "a"), 3, bucket_bytes=60_000
    )
    shuffled_rows = collect_in_shard_order(sharded_df)
    assert collect_id_text_pairs(shuffled_rows) == collect_id_text_pairs(ROWS)
    assert sharded_df.select("row.*").dtypes == docs_df.dtypes

    shard_sizes = []
    for shard in range(3):
        files = sorted((tmp_path / "a" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in files
            for slot in pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        assert max(pq.read_metadata(path).num_rows for path in files) < 200
        shard_sizes.append(len(slots))
    assert max(shard_sizes) - min(shard_sizes) <= 1

    hot_rows_by_decile = Counter(
        10 * i // len(shuffled_rows)
        for i, (doc_id, _) in enumerate(shuffled_rows)
        if doc_id == 5
    )
    assert len(hot_rows_by_decile) == 10 and all(
        35 < count < 85 for count in hot_rows_by_decile.values()
    )
    ids = np.array([doc_id for doc_id, _ in shuffled_rows if (doc_id or 0) >= 1000])
    assert (
        abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.1
        and abs(np.mean(ids[1:] > ids[:-1]) - 0.5) < 0.04
    )

    reordered_df = documents(spark, ROWS[::-1], partitions=5)
    assert (
        collect_in_shard_order(
            shuffle_into_shards(
                reordered_df, str(tmp_path / "b"), 3, bucket_bytes=60_000
            )
        )
        == shuffled_rows
    )
    assert (
        collect_in_shard_order(
            shuffle_into_shards(
                docs_df, str(tmp_path / "c"), 3, seed=1, bucket_bytes=60_000
            )
        )
        != shuffled_rows
    )


def test_fewer_rows_than_shards(spark, tmp_path):
    sharded_rows = shuffle_into_shards(
        documents(spark, ROWS[:2]), str(tmp_path / "few"), 4
    ).collect()
    assert len({row.shard for row in sharded_rows}) == 2 and {
        row.slot for row in sharded_rows
    } == {0}
    assert (
        shuffle_into_shards(documents(spark, []), str(tmp_path / "none"), 2).collect()
        == []
    )
