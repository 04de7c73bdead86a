"""Registry of all queries that run on the tables in a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.events import queries as events
from tallyworks.plans.heroes import queries as heroes
from tallyworks.plans.logs import queries as logs
from tallyworks.plans.movies import queries as movies
from tallyworks.plans.retail import queries as retail
from tallyworks.plans.shop import queries as shop
from tallyworks.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (retail, movies, heroes, shop, logs, events, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
