"""Tests for generic operators against brute-force references, covering skewed keys and partition boundaries."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from countylens.frames import collect_bounded
from countylens.operators import distribution, joins
from countylens.operators.components import connected_components
from countylens.operators.ordering import sum_squared_differences, with_row_number
from countylens.operators.pivot import pivot_sum, unpivot_cells
from countylens.operators.relational import deduplicate_by_key, preview_rows
from countylens.session import overridden
from countylens.workspace import Outputs, checkpoint_with_metrics, get_shared_folder
from countylens.workspace import checkpoint
from tests import brute_force
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def values():
    """Return a heavy-tailed sample in which a third of the values are identical."""
    rng = np.random.default_rng(1)
    return rng.permutation(
        np.concatenate([rng.standard_cauchy(4000), np.full(2000, 0.25)])
    )


@pytest.fixture
def table(spark, values):
    keys = [None if i % 50 == 0 else 0 if i % 2 else i % 97 for i in range(len(values))]
    return spark.createDataFrame(
        pa.table({"at": range(len(values)), "key": keys, "value": values})
    )


def test_metrics_are_counted_once(table, values):
    checkpointed_df, metrics = checkpoint_with_metrics(
        table.distinct(), count="count(*)", most="max(value)"
    )
    assert metrics == {"count": len(values), "most": values.max()}
    assert checkpointed_df.count() == len(values)
    assert checkpoint_with_metrics(table.where("false"), count="count(*)")[1] == {
        "count": 0
    }


def test_task_retries_do_not_affect_metrics_or_row_numbers(table, values, many_tasks):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise OSError("made to fail")

    flaky_df = table.select("value").mapInArrow(fail_once, "value DOUBLE")
    assert checkpoint_with_metrics(flaky_df, count="count(*)")[1] == {
        "count": len(values)
    }
    assert_same_rows(
        with_row_number(flaky_df, ["value"])[0],
        zip(np.sort(values), range(1, len(values) + 1)),
    )


def test_cluster_requires_a_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_overridden_settings_are_restored(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.countylens.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.countylens.unset", None) is None


def test_collect_bounded_raises_instead_of_truncating(table):
    with pytest.raises(ValueError, match="more than 10 things"):
        collect_bounded(table, 10, "things")


def test_deduplicate_by_key_keeps_whole_rows(spark):
    rows = [
        (1, None, "z"),
        (1, 2, None),
        (1, 2, "a"),
        (None, 1, "b"),
        (None, 1, "b"),
        (2, None, None),
    ]
    deduplicated_df = deduplicate_by_key(
        spark.createDataFrame(rows, "key INT, version INT, note STRING"),
        ["key"],
        ["version"],
    )
    assert_same_rows(deduplicated_df, [(1, 2, "a"), (None, 1, "b"), (2, None, None)])


def test_preview_sorts_nulls_last_and_numbers_duplicates_separately(spark):
    df = spark.createDataFrame([(None, 1), (2, 1), (2, 1), (2, 0)], "a INT, b INT")
    assert to_tuples(preview_rows(df, ["a"], 3)) == [(1, 2, 0), (2, 2, 1), (3, 2, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, how):
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (0, "twice"), (2, "cold"), (None, "null")],
        "key BIGINT, name STRING",
    )
    assert_same_rows(
        joins.salted_join(table, lookup_df, ["key"], how, rows_per_task=400),
        table.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, table, many_tasks):
    lookup_df = spark.range(100).toDF("key")
    joined_df = joins.salted_join(
        table, lookup_df, ["key"], rows_per_task=400
    ).withColumn("task", F.spark_partition_id())
    assert joined_df.where("key = 0").select("task").distinct().count() > 2


def test_large_lookup_has_no_broadcast_hint(table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup = joins.Lookup.of(table.selectExpr("at", "array(string(value)) AS text"))
    assert lookup.hinted() is lookup.rows
    assert joins.join_lookup(table, lookup, ["at"]).count() == table.count()


def test_with_row_number(table, values, many_tasks):
    ranked_df, row_count = with_row_number(table.select("value"), [F.desc("value")])
    assert row_count == len(values)
    assert_same_rows(
        ranked_df,
        zip(np.sort(values)[::-1], range(1, row_count + 1)),
        relative=0,
        absolute=0,
    )
    assert with_row_number(table.where("false"), ["value"])[0].count() == 0


def test_sum_squared_differences(table, values, many_tasks):
    assert sum_squared_differences(table, "value", ["at"]) == pytest.approx(
        np.sum(np.diff(values) ** 2), rel=1e-12
    )


def test_plots_handle_single_value_and_empty_input(spark):
    single_value_df = spark.createDataFrame(
        [(2.0,), (math.nan,), (None,), (math.inf,)], "v DOUBLE"
    )
    assert to_tuples(distribution.histogram(single_value_df, "v", 2)) == [
        (1, 1.5, 2.0, 0, 0.0),
        (2, 2.0, 2.5, 1, 2.0),
    ]
    assert to_tuples(distribution.normal_qq(single_value_df, "v")) == [
        (1, 2.0, 0.0, None)
    ]
    assert to_tuples(distribution.box_plot(single_value_df, "v").summary) == [
        (1, 2.0, 2.0, 2.0, 2.0, 2.0, 0, 0)
    ]
    for plot in (
        distribution.histogram,
        distribution.normal_qq,
        distribution.approximate_qq,
    ):
        assert to_tuples(plot(single_value_df.where("v < 0"), "v")) == []


def test_pivot_keeps_similar_values_distinct_after_write(spark):
    parties = ["Other", "OTHER", "other ", "year", "", "a.b`'"]
    rows = [(2000, party, votes) for votes, party in enumerate(parties)]
    long_df = spark.createDataFrame(
        [*rows, (None, None, 9)], "year INT, party STRING, votes BIGINT"
    )
    wide_df = Outputs(spark, "pivot").write(
        "wide", pivot_sum(long_df, ["year"], "party", "votes")
    )
    assert_same_rows(
        unpivot_cells(wide_df, "party", "votes"),
        rows + [(None, party, None) for party in parties],
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = np.random.default_rng(2)
    chain = rng.permutation(300).tolist()
    edges = [*zip(chain, chain[1:]), *((-1, leaf) for leaf in range(1000, 1300))]
    edges += [(a, b) for a, b in rng.integers(2000, 2600, (250, 2)).tolist() if a != b]
    labels_df = connected_components(
        spark.createDataFrame([*edges, *edges, (7, 7)], "a BIGINT, b BIGINT")
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(
        nodes for _, nodes in to_tuples(components_df)
    ) == brute_force.components(edges)


def test_size_estimates_do_not_compound_across_checkpoints(spark):
    df = spark.range(3)
    for _ in range(4):
        df = checkpoint(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
