"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairloom.plans import (
    audits,
    configured_jobs,
    dead_letters,
    ingest,
    monitoring,
    pairing,
    producers,
    raw_topic,
)

_MODULES = (
    raw_topic,
    configured_jobs,
    ingest,
    pairing,
    audits,
    dead_letters,
    producers,
    monitoring,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
