"""Broadcast this package's objects to executors that do not have the package installed."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def broadcast_with_classes(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value with its class definitions; a plain broadcast pickles them by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
