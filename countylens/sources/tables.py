"""Read a job's input tables by name from a directory of Parquet tables or from a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countylens.sources.schemas import TABLE_COLUMNS, to_ddl

DATABASE_PREFIX = "database:"


class Tables:
    """Provides access to input tables by name, as in ``tables["loans"]``.

    ``source`` is either a directory containing ``<name>.parquet`` for each table, or ``database:<name>``.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = str(source)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> Tables:
        """Create an instance that reads from a catalog database."""
        return cls(spark, DATABASE_PREFIX + database)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table with at least its declared columns. Passing the schema avoids schema inference."""
        if name not in self._opened:
            self._opened[name] = self.read(name, to_ddl(TABLE_COLUMNS[name]))
        return self._opened[name]

    def read(self, name: str, file_schema: str | None = None) -> DataFrame:
        """Read a table with all its columns, or with ``file_schema`` if given and the source is a directory."""
        if self.source.startswith(DATABASE_PREFIX):
            return self.spark.table(
                f"{self.source.removeprefix(DATABASE_PREFIX)}.{name}"
            )
        reader = (
            self.spark.read
            if file_schema is None
            else self.spark.read.schema(file_schema)
        )
        return reader.parquet(f"{self.source.rstrip('/')}/{name}.parquet")
