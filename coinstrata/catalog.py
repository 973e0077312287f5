"""Registry of all queries that can run against a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinstrata.analytics import queries as analytics
from coinstrata.layers import queries as layers
from coinstrata.models import queries as models
from coinstrata.plans import queries as plans
from coinstrata.quality import queries as quality
from coinstrata.reporting import queries as reporting
from coinstrata.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, layers, reporting, quality, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
