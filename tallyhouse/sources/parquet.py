"""Write a new Parquet folder and collect metrics on its rows in the same pass."""

import time
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Nothing reads the _SUCCESS marker, so skip it to save a storage call.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_REPORT_TIMEOUT_SECONDS = 30


def write_parquet(
    df: DataFrame,
    path: str,
    metric_exprs: Mapping[str, str],
    partition_by: str | None = None,
) -> dict[str, Any]:
    """Write ``df`` to ``path``, which must not exist, and return the named SQL aggregates.

    A retried task can be observed twice, so use aggregates that are unaffected by duplicates.
    """
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()]
    observation = Observation()
    observed_df = df.observe(observation, *aggregates) if metric_exprs else df
    observed_df.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    if not metric_exprs:
        return {}
    if _is_reported(observation):
        return observation.get
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.agg(*aggregates).first().asDict()


def _is_reported(observation: Observation) -> bool:
    """Return whether the metrics arrive in time; Spark's event queue drops events when full."""
    future = observation._jo.future()
    deadline = time.monotonic() + _REPORT_TIMEOUT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.005)
    return future.isCompleted()
