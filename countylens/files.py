"""List and open files on shared storage in cases that Spark's built-in readers do not support.

Spark's file index skips names that start with an underscore or a dot, and cannot open names containing a colon.
Input files can have arbitrary names, so tasks list and open them through PyArrow.
"""

from __future__ import annotations

import io
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from countylens.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Non-data files written by Hadoop tools: job success markers, checksums and in-progress uploads.
_IS_MARKER_FILE = (
    "name = '_SUCCESS' OR endswith(name, '.crc') OR endswith(name, '._COPYING_')"
)

# Opening a file costs about as much as parsing this many bytes.
_OPEN_COST_BYTES = 64 << 10
_TASK_BYTES = 64 << 20


def _get_hadoop_fs_and_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(folder))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """The full address that Spark takes a path for. One without a scheme lies in ``fs.defaultFS``."""
    filesystem, path = _get_hadoop_fs_and_path(spark, folder)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, folder: str) -> bool:
    """Return whether the path exists."""
    filesystem, path = _get_hadoop_fs_and_path(spark, folder)
    return filesystem.exists(path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def open_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tuple[dict, io.BufferedReader]]:
    """Yield each input row with an open reader for the file in its ``name`` column. Runs on executors."""
    filesystem, path = resolve_filesystem(folder)
    for batch in batches:
        for row in batch.to_pylist():
            with io.BufferedReader(
                filesystem.open_input_file(f"{path}/{row['name']}"), _OPEN_COST_BYTES
            ) as reader:
                yield row, reader


@dataclass(frozen=True)
class Manifest:
    """A listing of files in ``folder``, with their ``count`` and total ``size``.

    ``rows`` has one row per file, with the columns ``name``, ``size`` and ``modified``.
    """

    folder: str
    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Manifest:
        """List the files in ``folder`` non-recursively, on an executor. Marker files are logged and skipped.

        A missing folder produces an empty manifest.
        """
        folder = qualify_path(spark, folder)

        def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = resolve_filesystem(folder)
            file_infos = [
                info
                for info in filesystem.get_file_info(
                    fs.FileSelector(path, allow_not_found=True)
                )
                if info.is_file
            ]
            columns = {
                "name": pa.array([info.base_name for info in file_infos], pa.string()),
                "size": pa.array([info.size for info in file_infos], pa.int64()),
                "modified": pa.array(
                    [info.mtime_ns // 1000 for info in file_infos],
                    pa.timestamp("us", "UTC"),
                ),
            }
            yield from pa.table(columns).to_batches(10_000)

        files_df, metrics = checkpoint_with_metrics(
            spark.range(0, 1, 1, 1).mapInArrow(
                list_files, "name STRING, size BIGINT, modified TIMESTAMP"
            ),
            count=f"count_if(NOT ({_IS_MARKER_FILE}))",
            size="coalesce(sum(size), 0)",
            markers=f"count_if({_IS_MARKER_FILE})",
        )
        if metrics["markers"]:
            for marker in files_df.filter(_IS_MARKER_FILE).toLocalIterator():
                log.info("Skipped the marker %s in %s", marker.name, folder)
        return cls(
            folder,
            files_df.filter(f"NOT ({_IS_MARKER_FILE})"),
            metrics["count"],
            metrics["size"],
        )

    def narrowed(self, subset_df: DataFrame) -> Manifest:
        """Return a manifest of the files in ``subset_df``, a subset of this manifest's rows."""
        files_df, metrics = checkpoint_with_metrics(
            subset_df, count="count(*)", size="coalesce(sum(size), 0)"
        )
        return Manifest(self.folder, files_df, **metrics)

    def dealt(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition a DataFrame of work items for these files, based on the file count and total size."""
        cost_bytes = self.size + self.count * _OPEN_COST_BYTES
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(max(parallelism, cost_bytes // _TASK_BYTES), *keys)
