"""Job registry: the public functions of the job modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotbook.plans import (
    batch,
    incremental,
    learning,
    market,
    patterns,
    performance,
    quality,
    releases,
    reports,
    tax,
    valuation,
)
from lotbook.settings import Settings
from lotbook.streaming import ledger as ledger_streams
from lotbook.streaming import market as market_streams

Job = Callable[[SparkSession, str, Settings], DataFrame]

_MODULES = (
    batch,
    performance,
    quality,
    incremental,
    releases,
    reports,
    valuation,
    tax,
    market,
    patterns,
    learning,
    ledger_streams,
    market_streams,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
