"""Access to tables and views in the bronze, silver and gold databases by layer and name."""

from __future__ import annotations

import re
import threading

from pyspark.sql import DataFrame, SparkSession

from countylens import sqltext
from countylens.sinks.table import StoredTable
from countylens.sources.tables import Tables
from countylens.workspace import get_shared_folder, unique_name

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


class Warehouse:
    """A warehouse with one database per layer, named ``<prefix><layer>`` and created on first write.

    Databases are stored under ``root`` if given, otherwise in the catalog's default location.
    """

    def __init__(self, spark: SparkSession, prefix: str = "", root: str | None = None):
        self.spark = spark
        self.prefix = prefix
        self.root = root
        self._created: set[str] = set()
        self._creating = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "dev") -> Warehouse:
        """Return an empty sandbox warehouse in the shared folder, isolated from published tables."""
        return cls(spark, f"{unique_name(purpose)}_", get_shared_folder(spark))

    def database(self, layer: str | None) -> str:
        """Return the layer's database name, or the session's current database for a model with no layer."""
        if layer is None:
            return self.spark.catalog.currentDatabase()
        name = self.prefix + layer.strip()
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not a valid database name")
        return name

    def name(self, layer: str | None, name: str) -> str:
        """Return the fully qualified name of a table or view."""
        return f"{self.database(layer)}.{name}"

    def read(self, layer: str | None, name: str) -> DataFrame:
        """Read a published table or view."""
        return StoredTable(self.spark, self.name(layer, name)).read()

    def tables(self, layer: str | None) -> Tables:
        """Return a layer's tables for use as job input."""
        return Tables.in_database(self.spark, self.database(layer))

    def table(self, layer: str | None, name: str) -> StoredTable:
        """Return a writable table, creating its database if needed."""
        return StoredTable(
            self.spark, self.name(layer, name), self._create_database(layer)
        )

    def define_view(self, layer: str | None, name: str, query: str) -> None:
        """Create or replace a non-materialized view defined by ``query``."""
        self._create_database(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, name)} AS {query}")

    def _create_database(self, layer: str | None) -> str | None:
        """Create the layer's database if it does not exist, and return its folder if ``root`` is set."""
        database = self.database(layer)
        folder = self.root and f"{self.root.rstrip('/')}/{database}"
        with self._creating:
            if database not in self._created:
                location_clause = f"LOCATION {sqltext.string(folder)}" if folder else ""
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}"
                )
                self._created.add(database)
        return folder
