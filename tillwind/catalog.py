"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwind.plans.bakery import queries as bakery
from tillwind.plans.customers import queries as customers
from tillwind.plans.deaths import queries as deaths
from tillwind.plans.weather import queries as weather
from tillwind.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (bakery, customers, deaths, weather, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
