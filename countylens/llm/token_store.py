"""Parquet storage for a tokenized corpus, laid out for single-document lookups and metadata-only reads.

``tokens/`` holds one row per document, sorted by ascending ``doc_id`` across files, with the token ids in a list
column. Row groups and pages are small and indexed, so a filter on ``doc_id`` skips nearly all of them.
``parts/`` is a manifest with one row per file, including the file's starting token offset in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.frames import create_small_df
from countylens.llm.batches import slice_text_batches
from countylens.llm.documents import doc_id, sanitize_text
from countylens.llm.tokens import ENCODE_BATCH_BYTES, Encoder, ids_to_arrow_lists
from countylens.operators.joins import join_lookup

_ENCODED_SCHEMA = "doc_id BIGINT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
_PARTS_SCHEMA = "part INT, first_doc_id BIGINT, last_doc_id BIGINT, documents BIGINT, tokens BIGINT, part_start BIGINT"

# With dictionary encoding disabled, Parquet v2 stores integers as bit-packed deltas.
_ENCODING_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary#ids.list.element": "true"},
    "delta": {"parquet.enable.dictionary#ids.list.element": "false"},
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings: the token id encoding (``dictionary`` or ``delta``) and row group and page sizes."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def __post_init__(self):
        if self.encoding not in _ENCODING_OPTIONS:
            raise ValueError(
                f"The encoding must be one of {', '.join(_ENCODING_OPTIONS)}"
            )

    def options(self) -> dict[str, str | int]:
        """Return the options for Spark's Parquet writer."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
            **_ENCODING_OPTIONS[self.encoding],
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the token store in the directory ``path``."""

    spark: SparkSession
    path: str

    def write(
        self, docs: DataFrame, encoder: Encoder, layout: StorageLayout = StorageLayout()
    ) -> TokenStore:
        """Tokenize and write every row of ``docs``. The directory must not already contain a store.

        Texts are sorted before tokenization, so token ids are never shuffled. ``parts/`` is written last and marks
        the store as complete. Null text is treated as empty, and a null ``doc_id`` sorts first. Rows with the same
        ``doc_id`` are all stored, ordered by text hash, and may span files. Other columns are ignored.
        """
        encode = encoder.shared(self.spark)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
                ids, offsets = encode(batch["text"])
                columns = [
                    batch["doc_id"],
                    tokens_written + offsets[:-1],
                    offsets[1:] - offsets[:-1],
                    ids_to_arrow_lists(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
                tokens_written += len(ids)

        (
            docs.select(
                doc_id(),
                "text",
                F.xxhash64("text").alias("tie"),
                F.spark_partition_id().alias("origin"),
            )
            .repartitionByRange("doc_id", "tie", "origin")
            .sortWithinPartitions("doc_id", "tie")
            .select("doc_id", sanitize_text())
            .mapInArrow(encode_partition, _ENCODED_SCHEMA)
            .withColumn("part", F.spark_partition_id())
            .write.options(**layout.options())
            .parquet(f"{self.path}/tokens")
        )
        part_stats = (
            self._rows()
            .groupBy("part")
            .agg(F.min("doc_id"), F.max("doc_id"), F.count("*"), F.sum("n_tokens"))
        )
        parts = sorted(
            part_stats.collect()
        )  # Safe to collect: one row per task that wrote a file.
        part_starts = accumulate((part[-1] for part in parts), initial=0)
        manifest = create_small_df(
            self.spark,
            [(*part, start) for part, start in zip(parts, part_starts)],
            _PARTS_SCHEMA,
        )
        manifest.write.parquet(f"{self.path}/parts")
        return self

    def parts(self) -> DataFrame:
        """Read the manifest: each file's ``doc_id`` range, ``documents`` and ``tokens`` counts, and ``part_start``."""
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.path}/parts")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids`` for each document.

        Column pruning skips all token pages if ``ids`` is not selected; a ``doc_id`` filter reads only the relevant pages.
        """
        return self._located(self._rows())

    def overlapping(self, start: int, end: int) -> DataFrame:
        """Return the documents that overlap the corpus token range ``[start, end)``."""
        overlapping_parts = self.parts().filter(
            f"part_start < {end} AND part_start + tokens > {start}"
        )
        first_part, last_part = overlapping_parts.agg(
            F.min("part"), F.max("part")
        ).first()
        docs = self._located(
            self._rows().filter(F.col("part").between(first_part, last_part))
        )
        return docs.filter(f"start < {end} AND start + n_tokens > {start}")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(f"{_ENCODED_SCHEMA}, part INT").parquet(
            f"{self.path}/tokens"
        )

    def _located(self, df: DataFrame) -> DataFrame:
        joined = join_lookup(df, self.parts().select("part", "part_start"), ["part"])
        return joined.selectExpr(
            "doc_id", "part_start + offset AS start", "n_tokens", "ids"
        )
