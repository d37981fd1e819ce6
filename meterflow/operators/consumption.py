"""Consumption from lifetime counters.

A counter (kWh, m3) is a running total; consumption is a difference. The
dashboards use four definitions, each kept by the operator that uses it:

* ``spread``    - max - min within a bucket (hourly rollups, reports, deltas);
* ``net``       - last - first within a bucket, unclamped (zone trend);
* ``clamped``   - max(last - first, 0) per meter (daily zone figures, drill-down);
* reset-aware   - sum of positive steps between consecutive readings, additive
  across buckets (:func:`reset_aware_consumption`).

All aggregations are partial map-side first, so a meter that dominates the
table is combined on every map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.decode import is_finite
from meterflow.functions.ordering import first_value, last_value
from meterflow.functions.text import trimmed
from meterflow.functions.timefns import (bucket_start, parse_instant, to_date_start, ts_lit, utc_date)
from meterflow.operators.sequences import with_previous


def submeters(registry: DataFrame, meter_type: str = "electricity") -> DataFrame:
    """Registered meters of one type that are not main feeds: (meter_id, zone, description).

    ``zone`` is trimmed; ``description`` is kept as stored.
    """
    return (registry
            .where((F.col("meter_type") == meter_type) & (~F.col("is_main")))
            .select("meter_id", trimmed("zone").alias("zone"), "description"))


def finite_rows(counters: DataFrame, value: str) -> DataFrame:
    """Drop counter rows whose value is NaN or infinite."""
    return counters.where(is_finite(F.col(value)))


def bucket_use(counters: DataFrame, value: str, width: str, method: str,
               keys: tuple[str, ...] = ("meter_id",)) -> DataFrame:
    """Per (bucket, *keys): consumption by ``method`` = spread | net | clamped.

    Output columns: time (bucket start), keys..., use.
    """
    grouped = counters.groupBy(bucket_start("time", width).alias("time"), *keys)
    if method == "spread":
        return grouped.agg((F.max(value) - F.min(value)).alias("use"))
    diff = last_value(value, "time") - first_value(value, "time")
    if method == "net":
        return grouped.agg(diff.alias("use"))
    if method == "clamped":
        return grouped.agg(F.greatest(diff, F.lit(0.0)).alias("use"))
    raise ValueError(f"unknown consumption method {method!r}")


def submeter_counters(counters: DataFrame, registry: DataFrame, meter_type: str, value: str) -> DataFrame:
    """Finite counter rows of registered submeters, with zone and description attached.

    The registry side is small; the planner broadcasts it when its size estimate
    is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    return finite_rows(counters, value).join(submeters(registry, meter_type), "meter_id", "inner")


def zone_consumption(counters: DataFrame, registry: DataFrame, width: str = "1 day") -> DataFrame:
    """Electricity used per zone and bucket (default UTC day): each submeter's
    clamped last - first, summed by zone. Columns: time, zone, kwh_consumed."""
    per_meter = bucket_use(submeter_counters(counters, registry, "electricity", "total_kwh"),
                           "total_kwh", width, "clamped", ("meter_id", "zone"))
    return per_meter.groupBy("time", "zone").agg(F.sum("use").alias("kwh_consumed"))


def zone_trend(counters: DataFrame, registry: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Electricity per zone and 15-minute bucket: sum of unclamped last - first."""
    per_meter = bucket_use(submeter_counters(counters, registry, "electricity", "total_kwh"),
                           "total_kwh", width, "net", ("meter_id", "zone"))
    return per_meter.groupBy("time", "zone").agg(F.sum("use").alias("kwh_consumed"))


def zone_meter_consumption(counters: DataFrame, registry: DataFrame, zones: list[str] | None = None,
                           width: str = "15 minutes") -> DataFrame:
    """Clamped use per submeter and 15-minute bucket with zone and description."""
    rows = submeter_counters(counters, registry, "electricity", "total_kwh")
    if zones is not None:
        rows = rows.where(F.col("zone").isin([z.strip() for z in zones]))
    per_meter = bucket_use(rows, "total_kwh", width, "clamped", ("meter_id", "zone", "description"))
    return per_meter.select("time", "meter_id", "zone", "description", F.col("use").alias("kwh_consumed"))


def zone_counter_values(counters: DataFrame, registry: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Distinct raw counter values per submeter and bucket (NaN kept as a value)."""
    rows = counters.join(submeters(registry, "electricity"), "meter_id", "inner")
    return (rows.select(bucket_start("time", width).alias("time"), "meter_id", "total_kwh", "zone", "description")
            .distinct())


def meter_delta(counters: DataFrame, ids: list[str] | None = None, width: str = "15 minutes") -> DataFrame:
    """Counter spread (max - min) per meter and bucket for exact ids, main feeds included."""
    rows = finite_rows(counters, "total_kwh")
    if ids is not None:
        rows = rows.where(F.col("meter_id").isin(list(ids)))
    return bucket_use(rows, "total_kwh", width, "spread").withColumnRenamed("use", "delta")


def water_counter_by_minute(counters: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean water counter per UTC minute and trimmed description over water submeters.

    Exact repeats count once; meters sharing a description are averaged together.
    """
    subs = submeters(registry, "water").select("meter_id", trimmed("description").alias("description"))
    rows = finite_rows(counters, "total_m3").select("time", "meter_id", "total_m3").distinct()
    rows = rows.join(subs, "meter_id", "inner")
    return (rows.groupBy(bucket_start("time", "1 minute").alias("time"), "description")
            .agg(F.avg("total_m3").alias("total_m3")))


def water_consumption(counters: DataFrame, registry: DataFrame, as_of: str | dt.datetime,
                      periods: tuple[str, ...] = ("year", "month", "week", "day")) -> DataFrame:
    """Water used per description for each period to date: mean counter at the
    latest minute minus at the earliest minute in [period start, as_of].

    One pass over the minute means: every minute row is tagged with the periods
    whose range holds it (a projection and ``explode``, no join), then one
    aggregation per (period, description).
    """
    now = parse_instant(as_of)
    starts = {p: to_date_start(now, p) for p in periods}
    earliest = min(starts.values())
    # Raw-time bounds that reach the Parquet scan; the minute bounds below are exact.
    counters = counters.where((F.col("time") >= ts_lit(earliest))
                              & (F.col("time") < ts_lit(now.replace(second=0, microsecond=0) + dt.timedelta(minutes=1))))
    minutes = water_counter_by_minute(counters, registry).where(
        (F.col("time") >= ts_lit(earliest)) & (F.col("time") <= ts_lit(now)))
    tags = F.array(*[F.when(F.col("time") >= ts_lit(start), F.lit(p)) for p, start in starts.items()])
    tagged = minutes.withColumn("period", F.explode(F.filter(tags, lambda p: p.isNotNull())))
    return (tagged.groupBy("period", "description")
            .agg((F.max_by("total_m3", "time") - F.min_by("total_m3", "time")).alias("m3")))


def consumption_share(zone_totals: DataFrame, value: str = "kwh_consumed", by: str = "time") -> DataFrame:
    """Each slice's percentage of its period total; null when the total is 0.

    Runs on already aggregated rows (one per zone and day), so the window is small.
    """
    total = F.sum(value).over(Window.partitionBy(by))
    return zone_totals.withColumn("percent", F.try_divide(F.lit(100.0) * F.col(value), total))


def counter_steps(counters: DataFrame, value: str, keys: tuple[str, ...] = ("meter_id",),
                  chunk: str = "1 hour") -> DataFrame:
    """Finite readings with the previous reading of the same meter.

    Readings are ordered by time, ties by value ascending. Adds ``prev_time``
    and ``prev_<value>``; both null for a meter's first reading. Repeats are
    collapsed first with a map-side de-duplication, so even a row copied
    millions of times reaches the per-meter window only once per map task.
    """
    rows = finite_rows(counters, value).select("time", *keys, value).distinct()
    return with_previous(rows, list(keys), "time", [value], order=["time", value], chunk=chunk)


def reset_aware_consumption(counters: DataFrame, value: str = "total_kwh", width: str = "1 hour",
                            chunk: str = "1 hour") -> DataFrame:
    """Additive consumption per (bucket, meter): positive steps between consecutive
    readings credited to the later reading's bucket; ``resets`` counts backward steps.

    Summed over buckets the result is the same for every width. ``chunk`` bounds the
    readings of one meter that a task orders at a time.
    """
    steps = counter_steps(counters, value, chunk=chunk).withColumn("step", F.col(value) - F.col(f"prev_{value}"))
    return (steps.groupBy(bucket_start("time", width).alias("bucket"), "meter_id")
            .agg(F.coalesce(F.sum(F.greatest(F.col("step"), F.lit(0.0))), F.lit(0.0)).alias("consumed"),
                 F.count_if(F.col("step") < 0).cast("int").alias("resets")))


def counter_resets(counters: DataFrame, value: str, utility: str) -> DataFrame:
    """Every backward step of a counter: (utility, meter_id, time, before, after, drop)."""
    steps = counter_steps(counters, value)
    return (steps.where(F.col(value) < F.col(f"prev_{value}"))
            .select(F.lit(utility).alias("utility"), "meter_id", "time",
                    F.col(f"prev_{value}").alias("before"), F.col(value).alias("after"),
                    (F.col(f"prev_{value}") - F.col(value)).alias("drop")))


def daily_zone_energy(counters_by_utility: dict[str, tuple[DataFrame, str]], registry: DataFrame) -> DataFrame:
    """Reset-aware daily use per (day, zone, utility) over submeters, with meter counts.

    ``counters_by_utility`` maps a utility (registry meter_type) to its counter
    table and value column.
    """
    parts = []
    for utility, (counters, value) in counters_by_utility.items():
        subs = submeters(registry, utility).select("meter_id", "zone")
        steps = counter_steps(counters.join(subs.select("meter_id"), "meter_id", "left_semi"), value)
        per_meter = (steps.groupBy(utc_date("time").alias("day"), "meter_id")
                     .agg(F.sum(F.greatest(F.col(value) - F.col(f"prev_{value}"), F.lit(0.0))).alias("consumed")))
        parts.append(per_meter.join(subs, "meter_id", "inner").withColumn("utility", F.lit(utility)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("day", "zone", "utility")
            .agg(F.coalesce(F.sum("consumed"), F.lit(0.0)).alias("consumed"),
                 F.count(F.lit(1)).alias("meters")))


def ranked_zones(counters: DataFrame, registry: DataFrame) -> DataFrame:
    """Zones by total clamped daily consumption, with registered submeter counts and a gap-free rank."""
    daily = zone_consumption(counters, registry)
    totals = daily.groupBy("zone").agg(F.sum("kwh_consumed").alias("kwh_consumed"))
    meters = submeters(registry, "electricity").groupBy("zone").agg(F.count(F.lit(1)).alias("meters"))
    ranked = (meters.join(totals, "zone", "left")
              .select("zone", F.coalesce("kwh_consumed", F.lit(0.0)).alias("kwh_consumed"), "meters"))
    # One row per zone: a global window over a dimension-sized table.
    order = Window.orderBy(F.col("kwh_consumed").desc(), F.col("zone").asc())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))
