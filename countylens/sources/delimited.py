"""Reader for delimited text files with headers that vary from file to file.

Spark's CSV reader applies one header to all files and reads each file with multiline quoted fields in a single task.
This reader divides every file into splits. The first pass reads the headers and determines whether each split starts
inside a quoted field; the second parses the splits. File size only affects the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens import sqltext
from countylens.files import Manifest, open_files
from countylens.frames import arrow_schema, coalesce_batches
from countylens.functions.fields import (
    INFERRED_TYPES,
    column_names,
    infer_type_index,
    parse_field,
    snake_case,
)
from countylens.sources.records import TextFormat
from countylens.workspace import checkpoint_with_metrics

SPLIT_BYTES = 32 << 20

_PROBE_SCHEMA = """name STRING, start BIGINT, end BIGINT, body BIGINT, header ARRAY<STRING>, names ARRAY<STRING>,
    error STRING, from_plain BOOLEAN, from_quoted BOOLEAN"""


def _seek_line_start(source: BinaryIO, offset: int) -> int:
    """Seek to the first line that starts at or after ``offset`` and return its position."""
    source.seek(max(offset - 1, 0))
    if offset:
        source.readline()
    return source.tell()


class _DelimitedScan:
    """A split-based scan of delimited files. ``resolve_names`` maps a header and its filename to column names."""

    def __init__(
        self,
        manifest: Manifest,
        text_format: TextFormat,
        resolve_names: Callable[[list[str], str], list[str]],
    ):
        self.files = manifest
        self.text_format = text_format
        folder = manifest.folder

        def probe_split(split: dict, source: BinaryIO) -> dict:
            header = text_format.fields(text_format.header_record(source))
            split |= {
                "header": header,
                "body": source.tell(),
                "from_plain": False,
                "from_quoted": False,
            }
            if split["end"] < split["size"]:
                end = _seek_line_start(source, split["end"])
                lines = source.read(end - _seek_line_start(source, split["start"]))
                lines = lines[max(split["body"] - (end - len(lines)), 0) :]
                split["from_plain"] = text_format.ends_quoted(lines)
                split["from_quoted"] = text_format.ends_quoted(
                    lines, starts_quoted=True
                )
            try:
                return split | {"names": resolve_names(header, split["name"])}
            except ValueError as error:
                return split | {"error": str(error)}

        def probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    [probe_split(*split) for split in open_files([batch], folder)],
                    schema,
                )

        schema = arrow_schema(_PROBE_SCHEMA)
        start_expr = (
            f"explode(sequence(0L, greatest(size - 1, 0L), {SPLIT_BYTES}L)) AS start"
        )
        splits_df = manifest.rows.selectExpr("name", "size", start_expr)
        splits_df = manifest.dealt(
            splits_df.selectExpr("*", f"least(start + {SPLIT_BYTES}, size) AS end"),
            "name",
            "start",
        )
        splits_df = splits_df.mapInArrow(probe_batches, _PROBE_SCHEMA)
        self.splits, metrics = checkpoint_with_metrics(
            splits_df, error="min(error)", cuts="count_if(start > 0)"
        )
        self.cuts = metrics["cuts"]
        if metrics["error"] is not None:
            raise ValueError(metrics["error"])

    def column_names(self) -> set[str]:
        """Return the union of column names across all files."""
        return {
            name
            for (name,) in self.splits.select(F.explode("names")).distinct().collect()
        }

    def read(
        self, schema: str, transform: Callable[[dict, pa.Table], Iterable[list]]
    ) -> DataFrame:
        """Parse all splits. ``transform`` maps a split and a batch of its records to the columns of ``schema``."""
        folder = self.files.folder
        text_format = self.text_format
        output_schema = arrow_schema(schema)

        def find_record_start(source: BinaryIO, offset: int, in_quotes: bool) -> int:
            return _seek_line_start(source, offset) + len(
                text_format.rest_of_record(source, in_quotes)
            )

        def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for split, source in open_files(batches, folder):
                end = find_record_start(source, split["end"], split["ends_quoted"])
                start = source.seek(
                    max(
                        split["body"],
                        find_record_start(
                            source, split["start"], split["starts_quoted"]
                        ),
                    )
                )
                for table in text_format.tables(
                    source.read(max(end - start, 0)), len(split["names"])
                ):
                    yield from (
                        pa.table(arrays, schema=output_schema)
                        for arrays in transform(split, table)
                    )

        return self._with_quoting().mapInArrow(
            lambda batches: coalesce_batches(parse_splits(batches)), schema
        )

    def _with_quoting(self) -> DataFrame:
        """Return the splits with flags for whether each starts and ends inside a quoted field.

        Each split either preserves the quote state, toggles it, or resets it to a fixed value. The state is
        therefore determined by the most recent reset and the number of toggles since.
        """
        splits_df = self.splits.drop("header", "error")
        if not self.cuts:
            return splits_df.selectExpr(
                "*", "false AS starts_quoted", "false AS ends_quoted"
            )
        preceding_window = "OVER (PARTITION BY name ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        last_reset_expr = (
            "last(IF(from_plain = from_quoted, int(from_plain) + flips, NULL), true)"
        )
        splits_df = (
            splits_df.selectExpr(
                "*",
                f"count_if(from_plain AND NOT from_quoted) {preceding_window} AS flips",
            )
            .selectExpr(
                "*",
                f"(coalesce({last_reset_expr} {preceding_window}, 0) + flips) % 2 = 1 AS starts_quoted",
            )
            .selectExpr(
                "*", "IF(starts_quoted, from_quoted, from_plain) AS ends_quoted"
            )
        )
        return self.files.dealt(splits_df, "name", "start")


def scan_delimited(
    manifest: Manifest,
    types: Mapping[str, str] | None = None,
    text_format: TextFormat = TextFormat(),
    rename: Callable[[str], str] = snake_case,
    lenient: Container[str] = (),
    filename_column: str = "filename",
) -> DataFrame:
    """Read delimited files into one DataFrame, recording each row's source file in ``filename_column``.

    Columns are matched by header name after applying ``rename``. Those in ``types`` are parsed as that type and are
    null when missing from a file or a short record; all others remain strings. Fields beyond the header are ignored,
    and invalid bytes are decoded as U+FFFD. If ``types`` is omitted, the schema is inferred from all values.
    For ``lenient`` columns, see ``parse_field``.
    """
    if types is None:
        types = lenient = infer_column_types(infer_file_schemas(manifest, text_format))
        types.pop(filename_column, None)
    scan = _DelimitedScan(
        manifest,
        text_format,
        lambda header, filename: column_names(header, filename, types, rename),
    )
    columns = {
        **types,
        **dict.fromkeys(
            sorted(scan.column_names() - {*types, filename_column}), "string"
        ),
    }

    def align_by_name(split: dict, table: pa.Table) -> Iterator[list]:
        fields = dict(zip(split["names"], table.columns))
        nulls = pa.nulls(len(table), pa.string())
        yield [
            pa.repeat(split["name"], len(table)),
            *(fields.get(name, nulls) for name in columns),
        ]

    raw_df = scan.read(
        ", ".join(
            f"{sqltext.identifier(name)} STRING" for name in (filename_column, *columns)
        ),
        align_by_name,
    )
    return raw_df.select(
        filename_column,
        *(
            parse_field(name, data_type, name in lenient)
            for name, data_type in columns.items()
        ),
    )


def infer_file_schemas(
    manifest: Manifest, text_format: TextFormat = TextFormat()
) -> DataFrame:
    """Return the column name, inferred type, and filled and missing counts for each header field of each file."""

    def unpivot_by_position(split: dict, table: pa.Table) -> Iterator[list]:
        for i in range(len(split["names"])):
            values = (
                table[i] if i < table.num_columns else pa.nulls(len(table), pa.string())
            )
            yield [
                pa.repeat(split["name"], len(table)),
                pa.repeat(i + 1, len(table)),
                values,
            ]

    scan = _DelimitedScan(
        manifest, text_format, lambda header, _: list(map(snake_case, header))
    )
    stats_df = (
        scan.read("filename STRING, position INT, value STRING", unpivot_by_position)
        .withColumn("kind", infer_type_index("value"))
        .groupBy("filename", "position")
        .agg(
            F.expr("max(kind) AS kind"),
            F.expr("count_if(kind > 0) AS filled"),
            F.expr("count(*) AS records"),
        )
    )
    headers_df = (
        scan.splits.filter("start = 0")
        .selectExpr("name AS filename", "names", "posexplode(header) AS (place, field)")
        .selectExpr(
            "filename",
            "place + 1 AS position",
            "field AS header",
            "names[place] AS column_name",
        )
    )
    return headers_df.join(stats_df, ["filename", "position"], "left").selectExpr(
        *headers_df.columns,
        f"array({', '.join(map(sqltext.string, INFERRED_TYPES))})[coalesce(kind, 0)] AS inferred_type",
        "coalesce(filled, 0) AS filled",
        "coalesce(records - filled, 0) AS missing",
    )


def infer_column_types(file_schemas_df: DataFrame) -> dict[str, str]:
    """Return the widest inferred type for each column across all files. Empty columns default to string."""
    columns_df = (
        file_schemas_df.groupBy(
            F.expr(
                "coalesce(nullif(column_name, ''), 'unnamed_' || position) AS column_name"
            )
        )
        .agg(
            F.expr("min(position) AS position"),
            F.expr("collect_set(inferred_type) AS kinds"),
        )
        .orderBy("position", "column_name")
    )
    widest_types = {
        row.column_name: max(row.kinds, key=INFERRED_TYPES.index)
        for row in columns_df.collect()
    }
    return {
        name: "string" if data_type == "empty" else data_type
        for name, data_type in widest_types.items()
    }
