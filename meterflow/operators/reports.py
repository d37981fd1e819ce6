"""Calendar reports: periods relative to ``as_of``, report rows and the report matrix."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.decode import is_finite
from meterflow.functions.text import trimmed
from meterflow.functions.timefns import PERIODS, bucket_start, period_bounds, ts_lit
from meterflow.operators.consumption import submeters


def tag_periods(rows: DataFrame, as_of: str | dt.datetime, periods: Sequence[str] = PERIODS,
                tz: str = "UTC") -> DataFrame:
    """Add period, range_start, range_end and bucket; one row per (period, row) inside the period.

    The periods are a literal array of structs and each row keeps the ones
    whose half-open range holds it (projection + explode, no join). A raw time
    filter spanning all requested periods reaches the Parquet scan. Unknown
    period names give no rows. Periods and buckets follow the calendar of ``tz``.
    """
    known = [(p, period_bounds(p, as_of, tz)) for p in periods]
    known = [(p, b) for p, b in known if b is not None]
    if not known:
        return rows.where(F.lit(False)).select(
            F.lit(None).cast("string").alias("period"), F.lit(None).cast("timestamp").alias("range_start"),
            F.lit(None).cast("timestamp").alias("range_end"), F.lit(None).cast("timestamp").alias("bucket"),
            *rows.columns)
    lo = min(b[0] for _, b in known)
    hi = max(b[1] for _, b in known)
    rows = rows.where((F.col("time") >= ts_lit(lo)) & (F.col("time") < ts_lit(hi)))
    specs = F.array(*[
        F.struct(F.lit(p).alias("period"), ts_lit(b[0]).alias("range_start"), ts_lit(b[1]).alias("range_end"),
                 F.lit(b[2] == "1 hour").alias("hourly"))
        for p, b in known
    ])
    inside = F.filter(specs, lambda s: (F.col("time") >= s["range_start"]) & (F.col("time") < s["range_end"]))
    tagged = rows.withColumn("_p", F.explode(inside))
    return tagged.select(
        F.col("_p.period").alias("period"), F.col("_p.range_start").alias("range_start"),
        F.col("_p.range_end").alias("range_end"),
        F.when(F.col("_p.hourly"), bucket_start("time", "1 hour", tz))
        .otherwise(bucket_start("time", "1 day", tz)).alias("bucket"),
        *rows.columns)


def restrict_to_period(counters: DataFrame, as_of: str | dt.datetime,
                       periods: Sequence[str] = PERIODS) -> DataFrame:
    """Counter rows inside each named period, with the period's bounds and bucket."""
    return tag_periods(counters.select("time", "meter_id", "total_kwh"), as_of, periods).select(
        "period", "range_start", "range_end", "bucket", "time", "meter_id", "total_kwh")


def period_report(counters: DataFrame, registry: DataFrame, as_of: str | dt.datetime,
                  periods: Sequence[str] = PERIODS, zones: Sequence[str] | None = None,
                  tz: str = "UTC") -> DataFrame:
    """Counter max - min per electricity submeter and period bucket.

    Columns: period, time (bucket start), meter_id, description, value.
    """
    subs = submeters(registry, "electricity")
    if zones is not None:
        subs = subs.where(F.col("zone").isin([z.strip() for z in zones]))
    rows = (counters.where(is_finite(F.col("total_kwh")))
            .join(subs.select("meter_id", "description"), "meter_id")
            .select("time", "meter_id", "description", "total_kwh"))
    return (tag_periods(rows, as_of, periods, tz)
            .groupBy("period", F.col("bucket").alias("time"), "meter_id", "description")
            .agg((F.max("total_kwh") - F.min("total_kwh")).alias("value")))


def report_matrix(report: DataFrame) -> DataFrame:
    """Cells of one period's report plus a total row per meter (time null).

    One pass over the already aggregated cells with grouping sets.
    """
    return (report.groupingSets([["meter_id", "description", "time"], ["meter_id", "description"]],
                                "meter_id", "description", "time")
            .agg(F.sum("value").alias("value"))
            .select("time", "meter_id", "description", "value"))


def named_series(matrix: DataFrame) -> DataFrame:
    """A report matrix with ``series``, the name of each meter on the sheet, for its description.

    Meters that share a description are told apart by their id.
    """
    name = trimmed("description")
    # Every meter has one total row.
    meters = F.count_if(F.col("time").isNull()).over(Window.partitionBy(name))
    series = F.when(meters > 1, F.concat(name, F.lit(" ("), F.col("meter_id"), F.lit(")"))).otherwise(name)
    return matrix.select("time", "meter_id", series.alias("series"), "value")


def report_lines(named: DataFrame, tz: str = "UTC") -> DataFrame:
    """The sheet as people read it: a line per bucket in local time, a column per series, totals last.

    The names of the columns pass through the driver, as column names must.
    """
    names = [r.series for r in named.where(F.col("time").isNull()).select("series").distinct().orderBy("series").collect()]
    lines = named.groupBy("time").pivot("series", names).agg(F.first("value")) if names else named.select("time")
    local = F.date_format(F.from_utc_timestamp("time", tz), "yyyy-MM-dd HH:mm")
    # One period has at most 31 buckets.
    return lines.coalesce(1).sortWithinPartitions(F.col("time").asc_nulls_last()).withColumn(
        "time", F.coalesce(local, F.lit("total")))
