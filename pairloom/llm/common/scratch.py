"""Intermediate tables stored in the shared work folder so that they survive executor loss."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pairloom.sources.folders import temporary_work_folder, write_new

# Materializes a DataFrame by writing it as a table and reading it back.
Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
_session_ref_counts: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str] = {}


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames for the lifetime of the context.

    Within the context, Spark deletes each step's shuffle files once that step is written. A
    multi-step job therefore only needs enough local disk for its largest step.
    """
    with temporary_work_folder(spark, name) as folder, _eager_shuffle_cleanup(spark):
        yield lambda df: write_new(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the setting once no thread of the session needs it."""
    with _lock:
        if not _session_ref_counts[spark]:
            _previous_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _session_ref_counts[spark] -= 1
            if not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, _previous_settings.pop(spark))
