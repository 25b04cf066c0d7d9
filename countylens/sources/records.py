"""Record boundary detection for delimited text, and field parsing with Arrow's CSV parser.

Records end in LF or CRLF. A quote opens a quoted field only at the start of a field; elsewhere it is a literal.
The same rules apply to plain files and archive members of any size.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

_WHITESPACE = " \t\r\n"
_LONE_CR = re.compile(rb"\r(?!\n|\Z)")


@dataclass(frozen=True)
class TextFormat:
    """Delimiter and encoding of a text file. The encoding must be ASCII-compatible."""

    delimiter: str = ","
    encoding: str = "UTF-8"

    def ends_quoted(self, lines: bytes, starts_quoted: bool = False) -> bool:
        """Return whether the given complete lines end inside a quoted field."""
        field_char = rb"[^\n%b]" % re.escape(self.delimiter.encode())
        balanced_pattern = rb'(?:[^"]++|(?<=%b)"|"(?:[^"]++|"")*+")*+' % field_char
        return re.fullmatch(balanced_pattern, b'"' * starts_quoted + lines) is None

    def rest_of_record(self, stream: BinaryIO, in_quotes: bool) -> bytes:
        """Read the remaining lines of a record if a quoted field is open. ``stream`` must be at a line start."""
        lines = []
        while in_quotes and (line := stream.readline()):
            lines.append(line)
            in_quotes = self.ends_quoted(line, True)
        return b"".join(lines)

    def header_record(self, stream: BinaryIO) -> bytes:
        """Read and return the first non-blank record of a file, or empty bytes if there is none."""
        line = stream.readline().removeprefix(codecs.BOM_UTF8)
        while line and not line.strip(_WHITESPACE.encode()):
            line = stream.readline()
        return line + self.rest_of_record(stream, self.ends_quoted(line))

    def fields(self, record: bytes, errors: str = "replace") -> list[str]:
        """Parse a single record into its fields."""
        max_fields = record.count(self.delimiter.encode()) + 1
        return [
            column[0].as_py()
            for table in self.tables(record, max_fields, errors)
            for column in table.columns
        ]

    def tables(
        self,
        records: bytes,
        expected_fields: int,
        errors: str = "replace",
        balanced: bool = False,
    ) -> list[pa.Table]:
        """Parse complete records into Arrow tables of string columns, one table per distinct field count.

        Blank lines are skipped. Invalid bytes are handled according to ``errors``, as in ``bytes.decode``.
        An unterminated quoted field is closed at the end of the input; set ``balanced`` if there is known to be none.
        """
        text = records.decode(self.encoding, errors).encode()
        # Arrow treats a lone CR as a record terminator, so escape it before parsing.
        if escaped := bool(_LONE_CR.search(text)):
            text = _LONE_CR.sub(b"\x1br", text.replace(b"\x1b", b"\x1be"))
        ragged_rows = defaultdict(list)

        def collect_ragged(row: csv.InvalidRow) -> str:
            if row.actual_columns > 1 or row.text.strip(_WHITESPACE):
                ragged_rows[row.actual_columns].append(row.text)
            return "skip"

        def parse(lines: bytes, num_columns: int) -> pa.Table:
            names = list(map(str, range(num_columns)))
            # Prepend a newline so that Arrow does not strip a byte order mark from the first record.
            return csv.read_csv(
                pa.BufferReader(b"\n" + lines),
                csv.ReadOptions(
                    column_names=names, use_threads=False, block_size=len(lines) + 2
                ),
                csv.ParseOptions(
                    delimiter=self.delimiter,
                    newlines_in_values=True,
                    invalid_row_handler=collect_ragged,
                ),
                csv.ConvertOptions(
                    column_types=dict.fromkeys(names, pa.string()), check_utf8=False
                ),
            )

        # With at least two columns, a whitespace-only line is ragged and can be distinguished from quoted whitespace.
        tables = [
            parse(
                text + b'"' * (not balanced and self.ends_quoted(text)),
                max(expected_fields, 2),
            )
        ]
        tables += [
            parse("\n".join(lines).encode(), num_columns)
            for num_columns, lines in ragged_rows.items()
        ]
        return [
            _unescape_table(table) if escaped else table
            for table in tables
            if len(table)
        ]


def _unescape_table(table: pa.Table) -> pa.Table:
    columns = [
        pc.replace_substring(
            pc.replace_substring(column, "\x1br", "\r"), "\x1be", "\x1b"
        )
        for column in table
    ]
    return pa.table(columns, table.column_names)
