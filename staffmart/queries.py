"""Registry of named queries. Each takes a SparkSession and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffmart.history import queries as history
from staffmart.models import queries as models
from staffmart.operators import queries as tables
from staffmart.plans import queries as jobs
from staffmart.quality import queries as quality
from staffmart.reports import queries as reports
from staffmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (jobs, tables, quality, reports, history, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
