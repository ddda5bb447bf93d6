"""Broadcast objects from this package to executors that do not have it installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
