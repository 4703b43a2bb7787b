"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Staging a DataFrame computes it once, freezes its rows against lost executors, and gives the
planner its true size. Everything is written under one new subfolder per application, and only
what was made there is ever removed.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import TemporaryFolder
from tallyhouse.sources.parquet import write_parquet

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_run_folders_lock = threading.Lock()
_scoped_staged_tables: ContextVar[list | None] = ContextVar(
    "staged_in_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> TemporaryFolder:
    with _run_folders_lock:
        shared_folder = get_shared_folder(spark)
        run_key = (spark.sparkContext.applicationId, shared_folder)
        if run_key not in _run_folders:
            _run_folders[run_key] = TemporaryFolder(spark, shared_folder)
        return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, valid until the application exits."""
    return f"{_get_run_folder(spark).location}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back."""
    return stage_and_measure(df, label, partition_by)[0]


def stage_and_measure(
    df: DataFrame, label: str, partition_by: str | None = None, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` and evaluate SQL aggregates over it, as in ``write_parquet``."""
    spark = df.sparkSession
    folder = _get_run_folder(spark)
    name = f"{label}-{uuid.uuid4().hex}"
    if (staged_tables := _scoped_staged_tables.get()) is not None:
        staged_tables.append((folder, name))
    path = f"{folder.location}/{name}"
    metrics = write_parquet(df, path, metric_exprs, partition_by)
    return spark.read.schema(df.schema).parquet(path), metrics


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit.

    Use it for jobs that persist all results by then, so long-running streams do not accumulate files.
    """
    staged_tables: list[tuple[TemporaryFolder, str]] = []
    token = _scoped_staged_tables.set(staged_tables)
    try:
        yield
    finally:
        _scoped_staged_tables.reset(token)
        for folder, name in staged_tables:
            folder.remove(name)
