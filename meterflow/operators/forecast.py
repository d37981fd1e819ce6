"""Load forecast from each meter's own daily profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timefns import DAY_US, HOUR_US, bucket_start, parse_instant, ts_lit
from meterflow.operators.consumption import finite_rows


def load_forecast(readings: DataFrame, as_of: str | dt.datetime, hours: int = 24,
                  half_life_days: float = 7.0) -> DataFrame:
    """Expected mean power per meter for each of the ``hours`` from ``as_of``, a whole UTC hour.

    The forecast is the mean load at that hour of the day, recent days weighing more
    (half as much every ``half_life_days``). An hour of the day without history gets
    the mean of the other hours. Only readings before ``as_of`` count.
    """
    now = F.unix_micros(ts_lit(parse_instant(as_of)))
    rows = finite_rows(readings.where(F.col("time") < ts_lit(as_of)), "power_kw").distinct()
    hourly = rows.groupBy(bucket_start("time", "1 hour").alias("past"), "meter_id").agg(F.avg("power_kw").alias("kw"))
    days = (now - F.unix_micros("past")) / F.lit(DAY_US)
    # The floor keeps the weights of very old readings above zero.
    weight = F.greatest(F.pow(F.lit(0.5), days / half_life_days), F.lit(1e-30))
    profile = (hourly.groupBy("meter_id", _hour_of_day(F.unix_micros("past")).alias("hour_of_day"))
               .agg((F.sum(F.col("kw") * weight) / F.sum(weight)).alias("kw")))
    # At most 24 entries a meter.
    meters = profile.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "kw"))).alias("profile"), F.avg("kw").alias("usual"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead")
    start = now + F.col("ahead") * F.lit(HOUR_US)
    expected = F.coalesce(F.try_element_at("profile", _hour_of_day(start)), F.col("usual"))
    return meters.select("*", ahead).select(F.timestamp_micros(start).alias("hour"), "meter_id",
                                            expected.alias("forecast_kw"))


def _hour_of_day(micros):
    return F.floor(F.pmod(micros, F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int")
