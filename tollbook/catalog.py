"""Every result that can be asked for by name, as a function of a session and a data folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tollbook.analytics import queries as analytics
from tollbook.graph import queries as graph
from tollbook.models import queries as models
from tollbook.plans import queries as plans
from tollbook.quality import queries as quality
from tollbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, analytics, graph, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
