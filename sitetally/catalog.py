"""Registry of built-in queries by name. Each takes a session and a raw table directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans.fleet import queries as fleet
from sitetally.plans.gates import queries as gates
from sitetally.plans.links import queries as links
from sitetally.plans.org import queries as org
from sitetally.plans.procurement import queries as procurement
from sitetally.plans.refresh import queries as refresh
from sitetally.plans.watches import queries as watches
from sitetally.plans.workforce import queries as workforce
from sitetally.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        links,
        procurement,
        fleet,
        org,
        gates,
        watches,
        workforce,
        refresh,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
