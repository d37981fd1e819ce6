"""History maintenance: date-partitioned storage, retention, backfill and copy-text transfer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timefns import parse_instant, ts_lit, utc_date
from meterflow.session import fresh_dir
from meterflow.sources.tables import write_table


def store_partitioned(df: DataFrame, path: str) -> DataFrame:
    """Store a history table partitioned by the UTC date of ``time``; returns it read back."""
    return write_table(df.withColumn("date", utc_date("time")), path, partition_by=["date"])


def retention_cutoff(as_of: str | dt.datetime, days: int) -> dt.date:
    """First kept date. A date is expired when its whole UTC day ends at or before
    as_of - days, so the kept dates start at the date containing that instant."""
    cutoff = parse_instant(as_of).astimezone(dt.timezone.utc) - dt.timedelta(days=days)
    return cutoff.date()


def earliest_time(df: DataFrame) -> dt.datetime | None:
    """The table-wide minimum time (one scalar to the driver)."""
    return df.agg(F.min("time").alias("m")).first().m


def backfill_before_earliest(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows strictly before the target's earliest time, in the target's columns.

    Repeats are kept; an empty target gives no rows, so a rerun after the copy
    (whose earliest time has moved back) copies nothing.
    """
    first = earliest_time(target)
    cols = target.columns
    if first is None:
        return source.select(*cols).where(F.lit(False))
    return source.where(F.col("time") < F.lit(first)).select(*cols)


def backfill_missing(source: DataFrame, target: DataFrame, cutoff: str | dt.datetime,
                     keys: tuple[str, ...] = ("meter_id", "time")) -> DataFrame:
    """Distinct source rows before ``cutoff`` whose key is not yet in the target (safe to rerun)."""
    older = source.where(F.col("time") < ts_lit(cutoff)).select(*target.columns).distinct()
    # Only target rows before the cutoff can have the same time.
    present = target.where(F.col("time") < ts_lit(cutoff)).select(*keys).distinct()
    return older.join(present, list(keys), "left_anti").select(*target.columns)


def append_rows(spark: SparkSession, rows: DataFrame, target_path: str) -> int:
    """Append rows to a Parquet table, staging them first so the target is never read while written.

    Returns the number of rows appended.
    """
    staged = write_table(rows, fresh_dir(spark, "append-staging"))
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(target_path)
    return n
