"""Jobs that check meters against each other and look ahead: feed balance, peaks, counter checks, steam, forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import balance as B
from meterflow.operators.forecast import load_forecast as forecast_load
from meterflow.plans.sqltext import DAY, HOUR, QUARTER, bucket, trim
from meterflow.sources.tables import Tables


def _steps(table: str, value: str) -> str:
    """SQL for the usable readings of each meter (day, meter_id, v) with the step before each: rise and area."""
    return f"""
  (SELECT CAST({bucket('time', DAY)} AS DATE) AS day, meter_id, v,
          coalesce(greatest(v - lag(v) OVER w, 0), 0) AS rise,
          coalesce((v + lag(v) OVER w) / 2 * (epoch_us(time) - epoch_us(lag(time) OVER w)) / 3.6e9, 0) AS area
   FROM (SELECT DISTINCT time, meter_id, {value} AS v FROM {table} WHERE isfinite({value}))
   WINDOW w AS (PARTITION BY meter_id ORDER BY time, v))"""


_SITE = "CASE WHEN len(string_split(meter_id, '-')) > 2 THEN string_split(meter_id, '-')[2] END"


def feed_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What main feeds delivered against what submeters measured, per day, utility and site."""
    t = Tables(spark, tables_dir)
    counters = {"electricity": (t.energy_counters, "total_kwh"), "water": (t.water_counters, "total_m3")}
    return B.feed_balance(counters, t.meter_registry)


FEED_BALANCE_SQL = f"""
WITH steps AS (SELECT *, 'electricity' AS utility FROM {_steps('energy_counters', 'total_kwh')}
               UNION ALL SELECT *, 'water' FROM {_steps('water_counters', 'total_m3')}),
  sides AS (SELECT day, utility, {_SITE} AS site, sum(rise) FILTER (WHERE is_main) AS main_use,
                   sum(rise) FILTER (WHERE NOT is_main) AS sub_use
            FROM steps JOIN meter_registry USING (meter_id) WHERE meter_type = utility GROUP BY 1, 2, 3)
SELECT *, main_use - sub_use AS unmetered FROM sides
"""


def peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of an hour in which each site drew most electricity, per day."""
    t = Tables(spark, tables_dir)
    return B.peak_demand(t.power_readings, t.meter_registry)


PEAK_DEMAND_SQL = f"""
WITH feeds AS (SELECT {bucket('time', QUARTER)} AS start, meter_id, avg(abs(power_kw)) AS kw
               FROM (SELECT DISTINCT * FROM power_readings WHERE isfinite(power_kw))
               WHERE meter_id IN (SELECT meter_id FROM meter_registry WHERE meter_type = 'electricity' AND is_main)
               GROUP BY 1, 2),
  sites AS (SELECT start, {_SITE} AS site, sum(kw) AS kw FROM feeds GROUP BY 1, 2)
SELECT CAST(start AS DATE) AS day, site, first(start ORDER BY kw DESC, start) AS peak_start, max(kw) AS peak_kw,
       avg(kw) AS mean_kw
FROM sites GROUP BY 1, 2
"""


def peak_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The submeters behind each site's daily demand peak, to decide what to shift."""
    t = Tables(spark, tables_dir)
    return B.peak_contributors(t.power_readings, t.meter_registry)


PEAK_CONTRIBUTORS_SQL = f"""
WITH peaks AS ({PEAK_DEMAND_SQL}),
  means AS (SELECT {bucket('time', QUARTER)} AS start, meter_id, {_SITE} AS site, avg(abs(power_kw)) AS kw
            FROM (SELECT DISTINCT * FROM power_readings WHERE isfinite(power_kw))
            WHERE meter_id IN (SELECT meter_id FROM meter_registry WHERE meter_type = 'electricity' AND NOT is_main)
            GROUP BY 1, 2, 3),
  daily AS (SELECT CAST(start AS DATE) AS day, meter_id, avg(kw) AS mean_kw FROM means GROUP BY 1, 2)
SELECT p.day, p.site, m.meter_id, p.peak_start, m.kw, d.mean_kw, 100 * m.kw / nullif(p.peak_kw, 0) AS percent
FROM peaks p JOIN means m ON m.start = p.peak_start AND m.site IS NOT DISTINCT FROM p.site
JOIN daily d ON d.day = p.day AND d.meter_id = m.meter_id
"""


def unusual_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter's hourly load against its range at that hour on other days, to find leaks and machines left running."""
    t = Tables(spark, tables_dir)
    return B.unusual_load({"electricity": (t.power_readings, "power_kw"), "water": (t.water_readings, "flow_rate_m3h"),
                           "steam": (t.steam_readings, "flow_rate_kgh")})


UNUSUAL_LOAD_SQL = f"""
WITH rows AS (SELECT 'electricity' AS utility, time, meter_id, power_kw AS v FROM (SELECT DISTINCT * FROM power_readings)
              UNION ALL SELECT 'water', time, meter_id, flow_rate_m3h FROM (SELECT DISTINCT * FROM water_readings)
              UNION ALL SELECT 'steam', time, meter_id, flow_rate_kgh FROM (SELECT DISTINCT * FROM steam_readings)),
  loads AS (SELECT {bucket('time', HOUR)} AS hour, utility, meter_id, avg(v) AS load FROM rows WHERE isfinite(v) GROUP BY 1, 2, 3)
SELECT a.hour, a.utility, a.meter_id, any_value(a.load) AS load, CAST(count(b.load) AS INTEGER) AS other_days,
       median(b.load) AS usual, min(b.load) AS low, max(b.load) AS high
FROM loads a LEFT JOIN loads b ON a.utility = b.utility AND a.meter_id = b.meter_id AND a.hour <> b.hour
  AND epoch_us(a.hour) % 86400000000 = epoch_us(b.hour) % 86400000000
GROUP BY 1, 2, 3
"""


def consumption_by_tag(spark: SparkSession, tables_dir: str, having: dict[str, str] | None = None) -> DataFrame:
    """Daily electricity and water use by the meters' free-form tags, such as vendor or transformer ratio."""
    t = Tables(spark, tables_dir)
    counters = {"electricity": (t.energy_counters, "total_kwh"), "water": (t.water_counters, "total_m3")}
    return B.consumption_by_tag(counters, t.meter_registry, having)


def counter_power_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each electricity meter's counter against its own power readings, per day."""
    t = Tables(spark, tables_dir)
    return B.counter_power_check(t.energy_counters, t.power_readings)


COUNTER_POWER_CHECK_SQL = f"""
WITH c AS (SELECT day, meter_id, sum(rise) AS counter_kwh FROM {_steps('energy_counters', 'total_kwh')} GROUP BY 1, 2),
  p AS (SELECT day, meter_id, sum(area) AS power_kwh FROM {_steps('power_readings', 'abs(power_kw)')} GROUP BY 1, 2)
SELECT day, meter_id, counter_kwh, power_kwh, power_kwh / nullif(counter_kwh, 0) AS ratio
FROM c FULL JOIN p USING (day, meter_id)
"""


def steam_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steam used per zone and day, from flow readings."""
    t = Tables(spark, tables_dir)
    return B.steam_consumption(t.steam_readings, t.meter_registry)


STEAM_CONSUMPTION_SQL = f"""
SELECT day, {trim('zone')} AS zone, sum(area) AS steam_kg, count(DISTINCT meter_id) AS meters
FROM {_steps('steam_readings', 'flow_rate_kgh')} JOIN meter_registry USING (meter_id)
WHERE meter_type = 'steam' AND NOT is_main GROUP BY 1, 2
"""


def load_forecast(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-08T00:00:00Z") -> DataFrame:
    """Every electricity meter's load in each of the 24 hours from ``as_of``."""
    return forecast_load(Tables(spark, tables_dir).power_readings, as_of)
