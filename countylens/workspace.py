"""Checkpoints and side outputs, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import json
import logging
import os
import threading
import time
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_folder_lock = threading.Lock()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _default_folder(spark: SparkSession, name: str) -> str:
    """Return a path under the warehouse directory or, in local mode, under ``COUNTYLENS_WORK_DIR`` if set."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if _is_local(spark):
        root = os.environ.get("COUNTYLENS_WORK_DIR", root)
    return f"{root.rstrip('/')}/{name}"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                checkpoint_dir or _default_folder(spark, "countylens-checkpoints")
            )
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique, time-sortable name that is valid for directories and databases."""
    return f"{prefix}_{time.strftime('%Y%m%d_%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:8]}"


def new_folder_path(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Return a unique path under ``parent_dir``, which defaults to the shared checkpoint directory."""
    return (
        f"{(parent_dir or get_shared_folder(spark)).rstrip('/')}/{unique_name(prefix)}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage and truncate its lineage.

    Spark's own checkpoint retains the size estimate, which every join multiplies. In a loop the estimate soon has
    millions of digits and stalls query planning, so the result is rebuilt with a plan that has no statistics.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    jdf = df.checkpoint()._jdf
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jdf.logicalPlan().rdd(), jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate SQL aggregates over it in the same pass.

    The metrics are read from the completed query execution. An ``Observation`` would do the same, but in Spark 4.1
    it leaves the session unserialisable, after which fitted MLlib models fail to transform.
    """
    observed_df = df.observe(
        "measured", *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    checkpointed_df = checkpoint(observed_df)
    return checkpointed_df, json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("measured").json()
    )


class Outputs:
    """Writes the output tables of a job run. Each run has its own directory, so runs never overwrite each other."""

    def __init__(
        self, spark: SparkSession, job_name: str, parent_dir: str | None = None
    ):
        self.spark = spark
        self.folder = new_folder_path(
            spark, job_name, parent_dir or _default_folder(spark, "countylens-outputs")
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path, partitionBy=partition_by)
        log.info("Wrote %s", path)
        return self.spark.read.schema(df.schema).parquet(path)
