"""Hourly rollups of gauges and counters, and the incremental refresh of a stored rollup.

Rollups count exact repeated rows once. The de-duplication is a distinct with
map-side partial aggregation, so copies of a row collapse on every map task
before any shuffle; the rollup aggregation is partial map-side as well, so a
meter with a third of all rows is combined before it is exchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.decode import is_finite
from meterflow.functions.timefns import bucket_start, parse_instant, ts_lit

# name -> (value columns of the raw table, aggregate expressions)
ROLLUPS = {
    "hourly_electricity": [
        ("avg_kw", lambda: F.avg("power_kw")), ("max_kw", lambda: F.max("power_kw")),
        ("min_kw", lambda: F.min("power_kw")), ("avg_voltage", lambda: F.avg("voltage")),
        ("avg_pf", lambda: F.avg("power_factor")),
    ],
    "hourly_water": [("avg_flow", lambda: F.avg("flow_rate_m3h")), ("max_flow", lambda: F.max("flow_rate_m3h"))],
    "hourly_steam": [
        ("avg_flow", lambda: F.avg("flow_rate_kgh")), ("avg_temp", lambda: F.avg("temperature_c")),
        ("avg_pressure", lambda: F.avg("pressure_bar")),
    ],
    "hourly_consumption_electricity": [("kwh_consumed", lambda: F.max("total_kwh") - F.min("total_kwh"))],
    "hourly_consumption_water": [("m3_consumed", lambda: F.max("total_m3") - F.min("total_m3"))],
}

# Raw table and counter column (None for gauges) of each rollup.
ROLLUP_SOURCE = {
    "hourly_electricity": ("power_readings", None),
    "hourly_water": ("water_readings", None),
    "hourly_steam": ("steam_readings", None),
    "hourly_consumption_electricity": ("energy_counters", "total_kwh"),
    "hourly_consumption_water": ("water_counters", "total_m3"),
}


def hourly_rollup(raw: DataFrame, name: str) -> DataFrame:
    """One rollup by name over its raw table: (bucket, meter_id, measures...)."""
    _, counter = ROLLUP_SOURCE[name]
    rows = raw.where(is_finite(F.col(counter))) if counter else raw
    deduped = rows.dropDuplicates().withColumn("bucket", bucket_start("time", "1 hour"))
    return deduped.groupBy("bucket", "meter_id").agg(*[expr().alias(col) for col, expr in ROLLUPS[name]])


def refresh_window(as_of: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Buckets refreshed at ``as_of``: whole hours inside [as_of - 3 h, as_of - 1 h)."""
    now = parse_instant(as_of)
    lo, hi = now - dt.timedelta(hours=3), now - dt.timedelta(hours=1)
    first = lo if lo == lo.replace(minute=0, second=0, microsecond=0) else (
        lo.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1))
    last_end = hi.replace(minute=0, second=0, microsecond=0)  # buckets must end by hi
    return first, last_end


def refreshed_rollup(stored: DataFrame, raw: DataFrame, as_of: str | dt.datetime,
                     name: str = "hourly_electricity") -> DataFrame:
    """The stored rollup with the refresh window's buckets recomputed from raw rows.

    Buckets outside the window are kept exactly as stored, even if late rows
    arrived for them since. Only raw rows inside the window are read.
    """
    start, end = refresh_window(as_of)
    if end <= start:
        return stored
    window_rows = raw.where((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end)))
    fresh = hourly_rollup(window_rows, name)
    in_window = (F.col("bucket") >= ts_lit(start)) & (F.col("bucket") < ts_lit(end))
    return stored.where(~in_window).unionByName(fresh.select(*stored.columns))
