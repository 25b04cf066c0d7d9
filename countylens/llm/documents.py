"""Column helpers for reading a document table and joining operator results back to its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens import sqltext

# IDs may be null or duplicated, so documents are keyed by both ID and text hash. Null IDs sort last.
DOC_KEY = ["id_key", "text_key"]
_MAX_ID = (1 << 63) - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to BIGINT."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns. Rows with the same ID and text have the same key."""
    return [
        F.coalesce(doc_id(), F.lit(_MAX_ID)).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
    ]


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's columns."""
    return F.struct(*map(sqltext.identifier, df.columns)).alias("row")
