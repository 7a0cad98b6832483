"""Collect counts as observed metrics during a write, avoiding a second scan."""

from pyspark.sql import Column, DataFrame, Observation


class RunCounters:
    """Named counters for a single run."""

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def count(self, rows: DataFrame, **counts: Column) -> DataFrame:
        """Return ``rows`` with an observation that computes ``counts`` on the first action.

        There must be no shuffle between the observation and the write. Spark accumulates metrics
        from write tasks exactly once, but double-counts earlier stages rerun after executor loss.
        """
        observation = Observation()
        self._observations.update(dict.fromkeys(counts, observation))
        return rows.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )

    def __getitem__(self, name: str) -> int:
        """Return a counter's value, blocking until the observed DataFrame has been written."""
        return self._observations[name].get[name]
