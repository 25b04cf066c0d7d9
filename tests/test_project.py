"""End-to-end tests for the pipeline and CLI, from raw files to the fitted model."""

import pandas as pd
import pytest

from countylens import cli
from countylens.operators.profiles import profile_columns
from countylens.sinks.warehouse import BRONZE
from tests.support import assert_same_rows, write_files


@pytest.fixture
def command(spark, warehouse, monkeypatch, capsys):
    """Return a helper that runs a CLI command against the test session and warehouse and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args):
        cli.main(
            ["--prefix", warehouse.prefix, "--root", warehouse.root, *map(str, args)]
        )
        return capsys.readouterr().out

    return run_command


def test_load_infers_schema_of_delimited_files(warehouse, command, tmp_path):
    write_files(
        tmp_path / "rates", {"a.txt": "RateId;Rate;Filename;Note\n1;2.5;x\n01;3;NA\n"}
    )
    command("load", tmp_path, "rates", "--delimiter", ";")
    stored_df = warehouse.read(BRONZE, "rates")
    assert_same_rows(stored_df, [(1, 2.5, "x", None), (1, 3.0, None, None)])
    expected = [
        (1, "rate_id", "bigint", 2, 0, 1, 1.0, 1.0, None, None),
        (2, "rate", "double", 2, 0, 2, 2.5, 3.0, None, None),
        (3, "filename", "string", 1, 1, 1, None, None, "x", "x"),
        (4, "note", "string", 0, 2, 0, None, None, None, None),
    ]
    assert_same_rows(profile_columns(stored_df), expected)


def test_reports_are_listed_with_descriptions(command):
    assert (
        "county_urbanicity            Each county as urban, suburban or rural."
        in command("list").splitlines()
    )
