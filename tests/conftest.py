"""Shared fixtures for the Spark session and test data."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from countylens.reports import available_reports
from countylens.session import build_session
from countylens.sinks.warehouse import Warehouse
from countylens.sources.schemas import TABLE_COLUMNS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject a single task failure.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test inputs exercise partition boundaries."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture(scope="module")
def start_reports(spark):
    """Yield a function that runs reports concurrently, saving minutes, and returns a blocking result getter."""
    reports = available_reports()
    with ThreadPoolExecutor(4) as pool:

        def submit_reports(source, names):
            futures = {
                name: pool.submit(
                    lambda job: job(spark, source).toArrow(), reports[name]
                )
                for name in names
            }
            return lambda name: futures[name].result()

        yield submit_reports


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(sample, tmp_path_factory):
    """Create a copy of the sample dataset with deliberately skewed and corrupted loans.

    A third of the rows belong to one lender and a third to one county, one row has a thousand duplicates,
    some amounts are NaN or infinite, and the table is split across several files.
    """
    output_dir = tmp_path_factory.mktemp("awkward")
    for name in set(TABLE_COLUMNS) - {"loans"}:
        shutil.copyfile(f"{sample}/{name}.parquet", output_dir / f"{name}.parquet")
    source_table = pq.read_table(f"{sample}/loans.parquet")
    rows = source_table.to_pylist()
    rng = np.random.default_rng(7)
    hot_row = next(
        row for row in rows if None not in row.values() and row["jobs_reported"] > 0
    ).copy()
    for row in rows:
        if rng.random() < 1 / 3:
            row["originating_lender_id"] = hot_row["originating_lender_id"]
        if rng.random() < 1 / 3:
            row.update(
                project_state=hot_row["project_state"],
                project_county_name=hot_row["project_county_name"],
            )
        for name in (
            "initial_approval_amount",
            "current_approval_amount",
            "forgiveness_amount",
        ):
            if rng.random() < 0.01:
                row[name] = float(rng.choice([np.nan, np.inf, -np.inf]))
    table = pa.Table.from_pylist(rows + [hot_row] * 1000, source_table.schema)
    (output_dir / "loans.parquet").mkdir()
    for i, row_indices in enumerate(np.array_split(rng.permutation(len(table)), 4)):
        pq.write_table(
            table.take(row_indices), output_dir / "loans.parquet" / f"part-{i}.parquet"
        )
    return str(output_dir)
