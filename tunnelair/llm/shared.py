"""Broadcast objects that each Python worker deserializes once and caches across tasks."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class Shared(Generic[Value]):
    """A broadcast variable that serializes this package's class definitions along with its value.

    A plain broadcast would require workers to import those classes.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]
