"""Rollup jobs: the five hourly rollup tables and the incremental refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timefns import utc_date
from meterflow.operators import rollups as RU
from meterflow.plans.sqltext import HOUR, bucket
from meterflow.session import fresh_dir
from meterflow.sources.tables import Tables, write_table


def write_rollup(rollup: DataFrame, path: str) -> DataFrame:
    """Store a rollup partitioned by UTC date of its bucket; returns it read back."""
    out = write_table(rollup.withColumn("date", utc_date("bucket")), path, partition_by=["date"])
    return out.drop("date")


def _rollup_job(name: str):
    def job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
        source, _ = RU.ROLLUP_SOURCE[name]
        rollup = RU.hourly_rollup(Tables(spark, tables_dir)[source], name)
        path = out_dir or fresh_dir(spark, name)
        return write_rollup(rollup, os.path.join(path, name) if out_dir else path)
    job.__name__ = name
    job.__doc__ = f"Compute and store the {name.replace('_', ' ')} rollup; returns the stored table."
    return job


hourly_electricity = _rollup_job("hourly_electricity")
hourly_water = _rollup_job("hourly_water")
hourly_steam = _rollup_job("hourly_steam")
hourly_consumption_electricity = _rollup_job("hourly_consumption_electricity")
hourly_consumption_water = _rollup_job("hourly_consumption_water")


# DuckDB orders NaN above every number, like Spark, so plain max/min agree.
HOURLY_ELECTRICITY_SQL = f"""
SELECT {bucket('time', HOUR)} AS bucket, meter_id, avg(power_kw) AS avg_kw, max(power_kw) AS max_kw,
       min(power_kw) AS min_kw, avg(voltage) AS avg_voltage, avg(power_factor) AS avg_pf
FROM (SELECT DISTINCT * FROM power_readings) GROUP BY 1, 2
"""

HOURLY_WATER_SQL = f"""
SELECT {bucket('time', HOUR)} AS bucket, meter_id, avg(flow_rate_m3h) AS avg_flow, max(flow_rate_m3h) AS max_flow
FROM (SELECT DISTINCT * FROM water_readings) GROUP BY 1, 2
"""

HOURLY_STEAM_SQL = f"""
SELECT {bucket('time', HOUR)} AS bucket, meter_id, avg(flow_rate_kgh) AS avg_flow, avg(temperature_c) AS avg_temp,
       avg(pressure_bar) AS avg_pressure
FROM (SELECT DISTINCT * FROM steam_readings) GROUP BY 1, 2
"""

HOURLY_CONSUMPTION_ELECTRICITY_SQL = f"""
SELECT {bucket('time', HOUR)} AS bucket, meter_id, max(total_kwh) - min(total_kwh) AS kwh_consumed
FROM (SELECT DISTINCT * FROM energy_counters WHERE isfinite(total_kwh)) GROUP BY 1, 2
"""

HOURLY_CONSUMPTION_WATER_SQL = f"""
SELECT {bucket('time', HOUR)} AS bucket, meter_id, max(total_m3) - min(total_m3) AS m3_consumed
FROM (SELECT DISTINCT * FROM water_counters WHERE isfinite(total_m3)) GROUP BY 1, 2
"""


def refresh_stored_rollup(spark: SparkSession, tables_dir: str, rollup_path: str, as_of: str,
                          name: str = "hourly_electricity") -> DataFrame:
    """Refresh a stored rollup in place: recompute the window's hour buckets and
    overwrite only the date partitions they fall in (dynamic partition overwrite).
    Of raw tables kept by date, only the dates of the window are read.

    The merged partitions are staged first, because a job cannot overwrite the
    files it is reading. Other partitions, and other hours of the touched dates,
    are left as they were. Returns the stored rollup after the refresh.
    """
    start, end = RU.refresh_window(as_of)
    stored = spark.read.parquet(rollup_path)
    if end > start:
        raw = Tables(spark, tables_dir).between(start, end)[RU.ROLLUP_SOURCE[name][0]]
        touched = stored.where(F.col("date").between(start.date(), end.date()))
        merged = RU.refreshed_rollup(touched.drop("date"), raw, as_of, name).withColumn("date", utc_date("bucket"))
        staged = write_table(merged, fresh_dir(spark, f"{name}-refresh"), partition_by=["date"])
        (staged.select(*stored.columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(rollup_path))
    return spark.read.parquet(rollup_path).drop("date")
