"""Read tables from a plain folder with one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import Table


def build_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Build options that cap micro-batch size and lift Spark's default one-week file age limit."""
    if files_per_batch:
        return {"maxFileAge": "36500d", "maxFilesPerTrigger": files_per_batch}
    return {"maxFileAge": "36500d", "maxBytesPerTrigger": 256 * 1024**3}


class TableSource(Protocol):
    """Interface for reading tables from a folder, a table store or a database."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    spark: SparkSession
    location: str

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        options = build_stream_options(files_per_batch)
        reader = self.spark.readStream.schema(table.schema).options(**options)
        # Use a glob so the path can match either a single file or a directory.
        return reader.parquet(f"{self.location}/{{{table.name}.parquet}}")


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    folder = TableFolder(spark, location)
    return [folder.read(table) for table in tables]
