"""Metrics collected during a write with the Observation API, avoiding an extra pass."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation


def write_with_metrics(
    write_fn: Callable[[DataFrame], None], df: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, Any]:
    """Call `write_fn` on `df` and return the `metrics` observed over the written rows."""
    if not metrics:
        write_fn(df)
        return {}
    observation = Observation()
    write_fn(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return observation.get
