"""Discovery of report jobs whose only input is a source of bronze tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from countylens import analysis, audits, ingest, plans, sources


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions that take ``(spark, source)`` and return a DataFrame, keyed by name."""
    reports = {}
    for package in (sources, ingest, plans, analysis, audits):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                takes_source = list(signature.parameters)[:2] == ["spark", "source"]
                if (
                    takes_source
                    and signature.return_annotation == "DataFrame"
                    and not name.startswith("_")
                ):
                    reports[name] = function
    return dict(sorted(reports.items()))
