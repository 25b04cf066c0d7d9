"""Replace, append and merge operations for Parquet tables in the catalog.

Plain Parquet has no transactions, so an in-place overwrite loses data if the job fails midway. Instead,
data is written to a new folder and the catalog is updated only after the write completes. This makes the
update atomic per table, or per partition. Assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens import files, sqltext
from countylens.operators.joins import Lookup, row_size_sql
from countylens.operators.relational import deduplicate_by_key
from countylens.sources.schemas import to_ddl
from countylens.workspace import checkpoint_with_metrics, new_folder_path


class StoredTable:
    """A table named ``database.table``, partitioned by at most one non-null integer column."""

    def __init__(self, spark: SparkSession, name: str, base_path: str | None = None):
        """New data folders are created under ``base_path``, which defaults to the database location."""
        self.spark = spark
        self.name = name
        self._parent = base_path
        self._successor = f"{name}__next"
        self._in_use: dict[int | None, str] = {}
        self._superseded: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table exists in the catalog, first completing any interrupted table swap."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if staging_exists := self.spark.catalog.tableExists(self._successor):
            self._succeed()
        return staging_exists

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        self.exists()
        return self.spark.table(self.name)

    def partitions(self) -> list[int]:
        """Return the sorted partition values from catalog metadata, or an empty list if the table does not exist."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.exists()
            else []
        )
        return sorted(int(row.partition.rpartition("=")[2]) for row in partition_rows)

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def partition_column(self) -> str | None:
        """Return the partition column, or None if the table is unpartitioned."""
        col_names = [
            row.col_name
            for row in self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        ]
        if "# Partition Information" not in col_names:
            return None
        if col_names[-2] != "# col_name":
            raise ValueError(f"{self.name} is partitioned by several columns")
        return col_names[-1]

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        folder = self._write(rows, partition_by)
        self.adopt(folder, dict(rows.dtypes), partition_by)
        if partition_by is None:
            self._now_using({None: folder})

    def adopt(
        self,
        folder: str,
        column_types: Mapping[str, str],
        partition_by: str | None = None,
    ) -> None:
        """Point the table at the Parquet files in ``folder``, whose schema is given by ``column_types``.

        If the table is partitioned, or a column is dropped or changed, it is recreated as a staging table and then
        renamed. The next reader or writer completes an interrupted swap. Previous data files are not deleted.
        """
        if self.exists():
            existing_dtypes = self.read().dtypes
            if list(column_types.items())[
                : len(existing_dtypes)
            ] == existing_dtypes and not (partition_by or self.partition_column()):
                self._widen(column_types)
                self._point("SET", folder)
                return
            if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self.name} is not an external table, so defining it anew would delete its data"
                )
        elif partition_by is None:
            self._create(self.name, column_types, None, folder)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self._successor}")
        self._create(self._successor, column_types, partition_by, folder)
        if partition_by is not None:
            self.spark.catalog.recoverPartitions(self._successor)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._succeed()

    def _succeed(self) -> None:
        self.spark.sql(f"ALTER TABLE {self._successor} RENAME TO {self.name}")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` by column name, without deduplicating. New columns are added to the table schema.

        This is the only operation that writes in place, so a failure during the commit may leave a partial write.
        """
        if self.exists():
            self._conform(rows).write.insertInto(self.name)
        else:
            self.replace(rows)

    def add_partition(self, rows: DataFrame, column: str, value: int) -> None:
        """Atomically add ``rows`` as the new partition ``column = value``."""
        self.create_partitioned(dict(rows.dtypes), column)
        self._point(
            f"ADD PARTITION ({column} = {value})",
            self._write(self._conform(rows).drop(column)),
        )

    def forget_partitions(self, column: str, values: Sequence[int]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        if values:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(f'PARTITION ({column} = {value})' for value in values)}"
            )

    def create_partitioned(self, column_types: Mapping[str, str], column: str) -> None:
        """Create an empty table partitioned by the additional ``column``, if the table does not exist."""
        if not self.exists():
            self._create(
                self.name,
                {**column_types, column: "bigint"},
                column,
                self._new_folder(),
            )

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        """Upsert ``rows`` by ``keys``, using the incoming row with the greatest ``order_by`` values for each key.

        Key comparison is null-safe and the merge is idempotent. ``partition_by`` applies only to a new table.
        Only the partitions present in ``rows`` are rewritten, so a key must not move between partitions.
        Intended for small tables and updates that touch few partitions; otherwise see ``KeyedTable``.
        """
        updates_df = deduplicate_by_key(rows, keys, order_by)
        if not self.exists():
            self.replace(updates_df, partition_by)
            return

        column = self.partition_column()
        if column is not None and column not in rows.columns:
            raise ValueError(
                f"{self.name} is partitioned by {column!r}, which the incoming rows lack"
            )
        updates_df = self._conform(updates_df)
        updates_df, metrics = checkpoint_with_metrics(
            updates_df,
            key_bytes=f"sum({row_size_sql(updates_df.select(*keys).schema)})",
            touched=f"collect_set({column or 0})",
        )
        if not metrics["touched"]:
            return

        target_df = self.read()
        if column is not None:
            target_df = target_df.filter(
                f"{column} IN ({', '.join(map(str, metrics['touched']))})"
            )
        aliases = {sqltext.identifier(key): f"_key{i}" for i, key in enumerate(keys)}
        update_keys_df = Lookup(
            updates_df.select(*keys).toDF(*aliases.values()), metrics["key_bytes"]
        ).hinted()
        join_condition = F.expr(
            " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
        )
        folder = self._write(
            target_df.join(update_keys_df, join_condition, "left_anti").union(
                updates_df
            ),
            column,
        )

        if column is None:
            self._point("SET", folder)
            self._now_using({None: folder})
        else:
            self._repoint_partitions(column, metrics["touched"], folder)

    def _new_folder(self) -> str:
        database, table = self.name.split(".")
        self._parent = self._parent or unquote(
            self.spark.catalog.getDatabase(database).locationUri
        )
        return new_folder_path(self.spark, table, self._parent)

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = self._new_folder()
        rows.write.parquet(folder, partitionBy=partition_by)
        return folder

    def _create(
        self,
        name: str,
        column_types: Mapping[str, str],
        partition_by: str | None,
        folder: str,
    ) -> None:
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(column_types)}) USING parquet {partition_clause} LOCATION {sqltext.string(folder)}"
        )

    def _widen(self, column_types: Mapping[str, str]) -> dict[str, str]:
        """Add any missing columns to the table schema and return the resulting column types."""
        table_types = dict(self.read().dtypes)
        if new_columns := {
            name: data_type
            for name, data_type in column_types.items()
            if name not in table_types
        }:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_columns)})"
            )
            table_types = dict(self.read().dtypes)
        return table_types

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Add any new columns to the table, then align ``rows`` with the table's column order and types."""
        source_columns = {name: sqltext.identifier(name) for name in rows.columns}
        return rows.selectExpr(
            *(
                f"CAST({source_columns.get(name, 'NULL')} AS {data_type}) AS {sqltext.identifier(name)}"
                for name, data_type in self._widen(dict(rows.dtypes)).items()
            )
        )

    def _point(self, alter_clause: str, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {alter_clause} LOCATION {sqltext.string(folder)}"
        )

    def _repoint_partitions(
        self, column: str, values: Sequence[int], folder: str
    ) -> None:
        existing_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        for partition in (f"{column}={value}" for value in sorted(values)):
            alter_clause = (
                f"PARTITION ({partition}) SET"
                if partition in existing_partitions
                else f"ADD PARTITION ({partition})"
            )
            self._point(alter_clause, f"{folder}/{partition}")
        self._now_using(dict.fromkeys(values, folder))

    def _now_using(self, folders: dict[int | None, str]) -> None:
        """Record the active folders and delete stale ones, so a long-running writer does not accumulate old data.

        A folder written by this instance is deleted one update after it is superseded, which gives
        in-flight readers time to finish. Folders from other writers are never deleted.
        """
        for folder in self._superseded:
            filesystem, path = files.resolve_filesystem(
                files.qualify_path(self.spark, folder)
            )
            filesystem.delete_dir(path)
        previous_folders = set(self._in_use.values())
        self._in_use.update(folders)
        self._superseded = previous_folders - set(self._in_use.values())
