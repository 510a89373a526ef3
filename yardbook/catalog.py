"""Catalog of built-in queries: library functions that take a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from yardbook.models import queries as models
from yardbook.plans import queries as jobs
from yardbook.plans import steps
from yardbook.quality import queries as quality
from yardbook.reports import queries as reports
from yardbook.streaming import queries as streaming
from yardbook.warehouse import queries as warehouse


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: function
        for module in (jobs, warehouse, reports, quality, streaming, models, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
