"""Landing zone for raw input files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from countylens.files import Manifest, exists
from countylens.sources.records import TextFormat

# Formats of the datasets that are not published as comma-separated UTF-8.
PUBLISHED_FORMATS = {
    "state_crosswalk": TextFormat(delimiter="|"),
    "census_estimates": TextFormat(encoding="ISO-8859-1"),
}


@dataclass(frozen=True)
class Landing:
    """A read-only input directory with one subdirectory per bronze table, such as ``loans`` or ``area_titles``.

    ``formats`` overrides the file format per dataset. ``arrivals`` (``archive_name``, ``landed_at``) is an
    arrival log for wage archives; archives without an entry fall back to their file modification time.
    """

    root: str
    formats: Mapping[str, TextFormat] = field(default_factory=dict)
    arrivals: DataFrame | None = None

    def folder(self, dataset: str) -> str:
        """Return the landing directory for a dataset."""
        return f"{str(self.root).rstrip('/')}/{dataset}"

    def files(self, spark: SparkSession, dataset: str) -> Manifest:
        """List a dataset's files. Its subdirectory may be missing, but the landing zone root must exist."""
        if not exists(spark, self.root):
            raise FileNotFoundError(f"The landing folder {self.root} does not exist")
        return Manifest.of(spark, self.folder(dataset))

    def text_format(self, dataset: str) -> TextFormat:
        """Return the file format of a dataset."""
        return {**PUBLISHED_FORMATS, **self.formats}.get(dataset, TextFormat())
