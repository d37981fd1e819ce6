"""Typed readers for the metering tables stored as Parquet.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``: a file, a folder of part
files, a folder partitioned by ``date``, or live partitions as ingest writes them. Reading with the
explicit schema keeps the columns the same for all of them and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timefns import UTC, parse_instant
from meterflow.schemas import HISTORY_TABLES, TABLES
from meterflow.session import fresh_dir
from meterflow.sources.partitions import is_store, read_stored, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str,
               dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Read one metering table with its declared schema.

    The history tables of a store come from its live partitions, with one row for each
    reading that landed. ``dates`` skips the other partitions of tables stored by date.
    """
    schema = TABLES[name]
    if name in HISTORY_TABLES and is_store(spark, tables_dir):
        return read_stored(spark, tables_dir, name, schema, dates)
    table = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    if dates and "date" in table.columns:
        table = table.where(F.col("date").between(*dates))
    return table.select(*schema.names)


class Tables:
    """Lazy accessor: ``Tables(spark, dir).power_readings`` reads that table."""

    def __init__(self, spark: SparkSession, tables_dir: str, dates: tuple[dt.date, dt.date] | None = None):
        self.spark = spark
        self.dir = tables_dir
        self.dates = dates

    def between(self, start: str | dt.datetime | None, end: str | dt.datetime | None) -> Tables:
        """The same tables for a closed time range: days outside it are not read where a table is stored by date.

        Rows of the first and last day stay whole, so the range itself must still be applied.
        """
        if start is None or end is None:
            return self
        first, last = (parse_instant(x).astimezone(UTC).date() for x in (start, end))
        return Tables(self.spark, self.dir, (first, last))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self[name]
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name, self.dates)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and return it read back (which also cuts the lineage)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A table written once to a new work folder, for several outputs; the folder goes when the block ends."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    try:
        yield write_table(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
