"""Lazily build a large value once per Python worker and share it across that worker's tasks."""

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class WorkerCache(Generic[Value]):
    """Broadcast ``factory`` and cache its result on each worker.

    Everything ``factory`` references is broadcast with it, so the caller must bound its size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], Value]):
        # Use cloudpickle: broadcasts pickle classes by reference, which would require them to be
        # installed on the executors.
        self._state = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Value:
        """Return the cached value, building it on first access. Call from within a task."""
        state = self._state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
            del state["recipe"]
        return state["built"]
