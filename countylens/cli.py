"""The command line: one command per stage, one for the whole project, and one for any single report."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from countylens import project
from countylens.analysis.county_models import MODELS, analyze
from countylens.ingest.bronze import import_tables, load_bronze
from countylens.ingest.editions import load_inferred
from countylens.ingest.landing import Landing
from countylens.plans.layers import LAYER_OF, describe_models, publish_models
from countylens.reports import available_reports
from countylens.session import build_session
from countylens.sinks.warehouse import BRONZE, Warehouse
from countylens.sources.records import TextFormat
from countylens.sources.tables import Tables
from countylens.streaming.loans import watch_loan_files
from countylens.streaming.runner import Schedule
from countylens.workspace import Outputs

_MAX_DISPLAY_ROWS = 40


def _import(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Start the bronze layer from a folder of Parquet tables."""
    import_tables(warehouse, Tables(warehouse.spark, options.source))


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load the landed files into the bronze layer."""
    return load_bronze(
        warehouse, Landing(options.landing), options.development, options.years
    )


def _load(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load any other subfolder of delimited files into a bronze table, inferring the types."""
    landing = Landing(
        options.landing,
        {options.dataset: TextFormat(options.delimiter, options.encoding)},
    )
    return load_inferred(warehouse, landing, options.dataset, options.table)


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load loan files as they land."""
    watch_loan_files(
        warehouse, Landing(options.landing), Schedule(options.progress, options.every)
    ).awaitTermination()


def _transform(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Build all county models, or those named, from the bronze layer."""
    names = options.models or list(LAYER_OF)
    publish_models(warehouse, names)
    return describe_models(warehouse, names)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load new loan files and rebuild only the models that read loans."""
    return project.refresh_lending(warehouse, Landing(options.landing))


def _analyze(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Fit a county model to the gold view and write its diagnostics."""
    return analyze(
        warehouse, options.model, options.output, options.strict
    ).coefficients()


def _run(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Ingest, transform and refit the robust model."""
    return project.run_project(
        warehouse,
        Landing(options.landing),
        options.output,
        options.strict,
        options.years,
    )


def _study(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Ingest, transform, fit both county models and publish one report of them."""
    return project.publish_study(
        warehouse,
        Landing(options.landing),
        options.output,
        options.strict,
        options.years,
    )


def _report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run one model, study or audit."""
    spark = warehouse.spark
    report = available_reports()[options.name]
    offered = {"output": options.output, "warehouse": warehouse}
    taken = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(report).parameters
    }
    result = report(spark, options.source or warehouse.tables(BRONZE).source, **taken)
    return (
        Outputs(spark, options.name, options.output).write("result", result)
        if options.output
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="countylens", description="County-level analytics of relief loans."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="put before the database names bronze, silver and gold",
    )
    parser.add_argument(
        "--root", help="the folder of new databases; by default the catalog's warehouse"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in positional:
            added.add_argument(name, help=f"the {name} folder")
        return added

    command(_import, "source")
    ingest = command(_ingest, "landing")
    load = command(_load, "landing", "dataset")
    ingest.add_argument(
        "--development", action="store_true", help="load into a fresh database"
    )
    load.add_argument(
        "--table",
        help="the bronze table to replace; by default named after the dataset",
    )
    load.add_argument("--delimiter", default=",", help="what parts the fields")
    load.add_argument("--encoding", default="UTF-8", help="the charset of the files")
    command(_watch, "landing", "progress").add_argument(
        "--every", help="keep running, for example every '5 minutes'"
    )
    command(_transform).add_argument(
        "models", nargs="*", help=f"any of {', '.join(LAYER_OF)}"
    )
    command(_refresh, "landing")
    run = command(_run, "landing")
    study = command(_study, "landing")
    fit, report = command(_analyze), command(_report)
    fit.add_argument("model", choices=list(MODELS))
    report.add_argument(
        "name",
        choices=list(available_reports()),
        metavar="name",
        help="see the command 'list'",
    )
    report.add_argument(
        "--source",
        help="a folder of Parquet tables, or database:NAME; by default the bronze layer",
    )
    for writing in (fit, run, study, report):
        writing.add_argument(
            "--output", help="the folder under which result tables are written"
        )
    for loading in (ingest, run, study):
        loading.add_argument(
            "--years", type=int, nargs="+", help="load the wages of these years only"
        )
    for fitting in (fit, run, study):
        fitting.add_argument(
            "--strict",
            action="store_true",
            help="fail if any feature row is incomplete",
        )
    commands.add_parser("list", help="List the reports.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the start of its result."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, report in available_reports().items():
            print(f"{name:28} {report.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("countylens").setLevel(logging.INFO)
    # Commands run in separate applications, so the tables must be kept in a lasting catalog.
    spark = build_session(options.master, {"spark.sql.catalogImplementation": "hive"})
    result = options.action(Warehouse(spark, options.prefix, options.root), options)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
