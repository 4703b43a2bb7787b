"""A Parquet table store with atomic multi-table commits.

Every write goes to a new folder, ``<table>/write=<id>``. A batch becomes visible when its entry,
listing each table's current folders, is committed to ``_log``. As a result, readers never see
partial writes, a table can be rebuilt from itself, and no file is ever overwritten or deleted.
A store supports one writer at a time.

Small folders are compacted as they accumulate, always into one at least twice as large as any
input. This keeps the folder count and write amplification low, however many batches have run.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection
from concurrent.futures import Future
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import ConstraintViolation, require_unique
from tallyhouse.parallel import run_in_background
from tallyhouse.schemas import Table
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.parquet import write_parquet

FOLDERS_PER_MERGE = 8


class ConcurrentWriteError(RuntimeError):
    """Another batch was committed after this one began."""


@dataclass
class LogEntry:
    """A snapshot of the store after one batch, keyed by table name.

    ``marks`` holds the input offset each table or stream has reached. ``restarts`` holds the version
    in which each table was last truncated; it has been append-only since then.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    links: dict[str, str] = field(default_factory=dict)
    last_keys: dict[str, int] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    restarts: dict[str, int] = field(default_factory=dict)


def _format_entry_name(version: int) -> str:
    return f"{version:012d}.json"


class TableStore:
    """The tables stored under one location. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).location
        self._log = Folder(spark, f"{self.location}/_log")
        version = self._last_version()
        self._latest = (
            self._load(_format_entry_name(version)) if version else LogEntry()
        )

    def _last_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids listing the log."""
        upper_bound = 1
        while self._log.has(_format_entry_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda v: not self._log.has(_format_entry_name(v)),
        )

    def _load(self, name: str) -> LogEntry:
        return LogEntry(**json.loads(self._log.read_text(name)))

    def latest(self) -> LogEntry:
        entry = self._latest
        while self._log.has(name := _format_entry_name(entry.version + 1)):
            entry = self._latest = self._load(name)
        return entry

    def has(self, table: Table, as_of: LogEntry | None = None) -> bool:
        entry = as_of or self.latest()
        return table.name in entry.folders or table.name in entry.links

    def read(self, table: Table, as_of: LogEntry | None = None) -> DataFrame:
        """Read the current table. Share one ``latest()`` across reads for a consistent snapshot."""
        entry = as_of or self.latest()
        folders = entry.folders.get(table.name, [])
        df = self.scan(table, folders, entry.links.get(table.name))
        return table.conform(table.fold(df)) if table.fold and len(folders) > 1 else df

    def scan(
        self, table: Table, folders: list[str], linked_path: str | None = None
    ) -> DataFrame:
        """Read the rows in the given folders of a table, plus those at ``linked_path`` if set."""
        paths = ([linked_path] if linked_path else []) + [
            f"{self.location}/{folder}" for folder in folders
        ]
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema)
        if table.partition_by is None:
            return reader.parquet(*paths)
        reader = reader.option("basePath", f"{self.location}/{table.name}")
        return reader.parquet(*paths).selectExpr(*table.columns)

    def begin(self) -> "Batch":
        return Batch(self)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a single table in its own batch and return the stored rows."""
        batch = self.begin()
        stored_df = batch.replace(table, df)
        batch.commit()
        return stored_df

    def compact(self, table: Table) -> None:
        """Compact a table fragmented by many small appends into one folder of large files."""
        batch = self.begin()
        batch.merge(table)
        batch.commit()

    def publish(self, entry: LogEntry) -> None:
        try:
            self._log.publish_text(
                _format_entry_name(entry.version), json.dumps(asdict(entry), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed during the batch"
            ) from error

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders for a retention job to delete while the store is idle."""
        active_folders = {
            "/".join(folder.split("/")[:2])
            for folders in self.latest().folders.values()
            for folder in folders
        }
        return sorted(
            f"{self.location}/{table_name}/{folder_name}"
            for table_name in Folder(self.spark, self.location).names()
            for folder_name in Folder(
                self.spark, f"{self.location}/{table_name}"
            ).names()
            if folder_name.startswith("write=")
            and f"{table_name}/{folder_name}" not in active_folders
        )


class Batch:
    """A transaction on a store. Its changes are visible only to this batch until ``commit``.

    Different tables may be written from different threads. Each write returns the stored rows.
    A batch that violates a table's constraints raises ``ConstraintViolation`` and changes nothing.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        self._entry = copy.deepcopy(store.latest())
        self._entry.version += 1
        self._checks: list[Future] = []

    def has(self, table: Table) -> bool:
        return self.store.has(table, self._entry)

    def read(self, table: Table) -> DataFrame:
        return self.store.read(table, self._entry)

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key, or 0. The log tracks it so loads avoid a full scan."""
        last_keys = self._entry.last_keys
        if table.name not in last_keys and table.name in self._entry.links:
            last_keys[table.name] = (
                self.read(table).agg(F.max(table.serial_key)).first()[0] or 0
            )
        return last_keys.get(table.name, 0)

    def truncate(self, *tables: Table) -> None:
        entry = self._entry
        for table in tables:
            for state in (entry.folders, entry.links, entry.last_keys, entry.marks):
                state.pop(table.name, None)
            entry.restarts[table.name] = entry.version

    def generation(self, table: Table) -> str:
        """Return an identifier that is stable as long as ``table`` is only appended to."""
        return f"{self.store.location}@{self._entry.restarts.get(table.name, 0)}"

    def link(self, table: Table, path: str) -> None:
        """Reset ``table`` to a shallow clone of external files, which are not copied or modified."""
        if table.partition_by:
            raise ValueError(f"{table.name} is partitioned and cannot be linked")
        self.truncate(table)
        self._entry.links[table.name] = Folder(self.spark, path).location

    def _write(self, table: Table, df: DataFrame) -> tuple[list[str], dict[str, Any]]:
        folder = f"{table.name}/write=w{uuid.uuid4().hex}"
        path = f"{self.store.location}/{folder}"
        metrics = write_parquet(
            table.conform(df), path, _build_write_metrics(table), table.partition_by
        )
        if table.partition_by:
            return [
                f"{folder}/{table.partition_by}={v}"
                for v in sorted(metrics["partitions"])
            ], metrics
        return [folder], metrics

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``. If the table has a ``MergeSpec``, ``df`` must be unique on the merge key."""
        folders, metrics = self._write(table, df)
        if null_columns := [
            column for column in table.columns if metrics.get(f"null_{column}")
        ]:
            raise ConstraintViolation(
                f"{table.name} would hold nulls in {', '.join(null_columns)}"
            )
        if metrics.get("last_key") is not None:
            if (
                metrics["first_key"] <= self.last_key(table)
                and table.name in self._entry.last_keys
            ):
                raise ConstraintViolation(
                    f"{table.name}.{table.serial_key} must keep rising"
                )
            self._entry.last_keys[table.name] = metrics["last_key"]

        appended_df = self.store.scan(table, folders)
        if table.unique:
            # Increasing keys cannot collide with existing ones, so skip listing historical sales files.
            existing_df = (
                None if table.unique == (table.serial_key,) else self.read(table)
            )
            check = partial(require_unique, table, appended_df, existing_df)
            self._checks.append(run_in_background(self.spark, check))
        self._entry.folders.setdefault(table.name, []).extend(folders)
        if small_folders := self._small_folders(table):
            self.merge(table, small_folders)
        return appended_df

    def _small_folders(self, table: Table) -> list[str]:
        """Return the folders to compact, or an empty list if there are too few.

        Selects the largest set in which no folder is larger than the others combined.
        """
        folders = self._entry.folders[table.name]
        if table.partition_by or len(folders) < FOLDERS_PER_MERGE:
            return []
        folders_by_size = sorted(
            (Folder(self.spark, f"{self.store.location}/{f}").size(), f)
            for f in folders
        )
        cumulative_sizes = accumulate(size for size, _ in folders_by_size)
        eligible_counts = [
            i + 1
            for i, total in enumerate(cumulative_sizes)
            if 2 * folders_by_size[i][0] <= total
        ]
        count = max(eligible_counts, default=0)
        return (
            [folder for _, folder in folders_by_size[:count]]
            if count >= FOLDERS_PER_MERGE
            else []
        )

    def merge(self, table: Table, folders: list[str] | None = None) -> None:
        """Compact ``folders``, or the whole table by default, into one folder. Data is unchanged."""
        df = self.store.scan(table, folders) if folders else self.read(table)
        remaining_folders = [
            f
            for f in self._entry.folders.get(table.name, [])
            if folders and f not in folders
        ]
        if table.fold and not remaining_folders:
            df = table.fold(df)
        if sort_key := table.found_by or table.serial_key:
            df = df.orderBy(sort_key)
        self._entry.folders[table.name] = remaining_folders + self._write(table, df)[0]
        if not folders:
            self._entry.last_keys[table.name] = (
                self.last_key(table) if table.serial_key else 0
            )
            self._entry.links.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self.truncate(table)
        return self.append(table, df)

    def rewrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Like ``replace``, but previously assigned surrogate keys are never reused."""
        last_key = self.last_key(table)
        stored_df = self.replace(table, df)
        self._entry.last_keys[table.name] = max(last_key, self.last_key(table))
        return stored_df

    def replace_partitions(
        self, table: Table, partition_values: Collection[int], df: DataFrame
    ) -> DataFrame:
        """Replace the given partitions with ``df``; other partitions keep their files."""
        stale_suffixes = tuple(
            f"/{table.partition_by}={value}" for value in partition_values
        )
        folders = self._entry.folders.get(table.name, [])
        self._entry.folders[table.name] = [
            f for f in folders if not f.endswith(stale_suffixes)
        ]
        return self.append(table, df)

    def mark(self, name: str, offset: Any) -> None:
        """Record, atomically with the data, that ``name`` has consumed its input up to ``offset``."""
        self._entry.marks[name] = offset

    def marked(self, name: str) -> Any:
        return self._entry.marks.get(name)

    def commit(self) -> None:
        """Commit the batch, unless it violates a unique constraint."""
        for check in self._checks:
            check.result()
        self.store.publish(self._entry)


def _build_write_metrics(table: Table) -> dict[str, str]:
    """Build the SQL aggregates to collect on write: null checks, key range and partition values."""
    metric_exprs = {
        f"null_{column}": f"any({column} IS NULL)"
        for column in table.columns
        if table.required or column == table.partition_by
    }
    if key := table.serial_key:
        metric_exprs |= {"first_key": f"min({key})", "last_key": f"max({key})"}
    if table.partition_by:
        metric_exprs["partitions"] = f"collect_set({table.partition_by})"
    return metric_exprs
