"""Broadcast this package's objects to workers that do not have the package installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles to its value. A plain broadcast would pickle classes by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Workers reuse the value and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
