"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.plans import (
    batch_runs,
    finance,
    forecasts,
    operations,
    quality,
    raw_text,
    shipment_facts,
    stream_runs,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    raw_text,
    quality,
    shipment_facts,
    batch_runs,
    operations,
    finance,
    forecasts,
    stream_runs,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
