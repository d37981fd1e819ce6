"""Energy jobs: zone consumption, trends, drill-downs, water use and reset-aware figures.

Each job reads the tables it needs from ``tables_dir`` and returns one lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.timefns import parse_instant, to_date_start
from meterflow.operators import consumption as C
from meterflow.plans.sqltext import DAY, HOUR, MINUTE, QUARTER, bucket, trim
from meterflow.sources.tables import Tables

DEFAULT_AS_OF = "2025-03-09T22:00:00Z"


def zone_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electricity used per zone and UTC day: clamped last - first per submeter, summed."""
    t = Tables(spark, tables_dir)
    return C.zone_consumption(t.energy_counters, t.meter_registry).select("time", "zone", "kwh_consumed")


_SUBMETERS = f"""
  sub AS (SELECT meter_id, {trim('zone')} AS zone, description FROM meter_registry
          WHERE meter_type = 'electricity' AND NOT is_main)"""


def _clamped_or_net(width: int, clamp: bool, extra: str = "") -> str:
    diff = ("first(c.total_kwh ORDER BY c.time DESC, c.total_kwh DESC)"
            " - first(c.total_kwh ORDER BY c.time ASC, c.total_kwh DESC)")
    use = f"greatest({diff}, 0)" if clamp else diff
    return f"""
  SELECT {bucket('c.time', width)} AS time, s.zone, c.meter_id{extra}, {use} AS use
  FROM energy_counters c JOIN sub s ON c.meter_id = s.meter_id
  WHERE isfinite(c.total_kwh)
  GROUP BY 1, 2, 3{', 4' if extra else ''}"""


ZONE_CONSUMPTION_SQL = f"""
WITH {_SUBMETERS},
  per AS ({_clamped_or_net(DAY, True)})
SELECT time, zone, sum(use) AS kwh_consumed FROM per GROUP BY time, zone
"""


def zone_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electricity per zone and 15-minute bucket: unclamped last - first per submeter, summed."""
    t = Tables(spark, tables_dir)
    return C.zone_trend(t.energy_counters, t.meter_registry).select("time", "zone", "kwh_consumed")


ZONE_TREND_SQL = f"""
WITH {_SUBMETERS},
  per AS ({_clamped_or_net(QUARTER, False)})
SELECT time, zone, sum(use) AS kwh_consumed FROM per GROUP BY time, zone
"""


def zone_meter_consumption(spark: SparkSession, tables_dir: str, zones: list[str] | None = None) -> DataFrame:
    """Clamped use per submeter and 15-minute bucket, with zone and description."""
    t = Tables(spark, tables_dir)
    return C.zone_meter_consumption(t.energy_counters, t.meter_registry, zones)


ZONE_METER_CONSUMPTION_SQL = f"""
WITH {_SUBMETERS},
  per AS ({_clamped_or_net(QUARTER, True, ", s.description")})
SELECT time, meter_id, zone, description, use AS kwh_consumed FROM per
"""


def zone_counter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct counter values per submeter and 15-minute bucket, for audits."""
    t = Tables(spark, tables_dir)
    return C.zone_counter_values(t.energy_counters, t.meter_registry)


ZONE_COUNTER_VALUES_SQL = f"""
WITH {_SUBMETERS}
SELECT DISTINCT {bucket('c.time', QUARTER)} AS time, c.meter_id, c.total_kwh, s.zone, s.description
FROM energy_counters c JOIN sub s ON c.meter_id = s.meter_id
"""


def meter_delta(spark: SparkSession, tables_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Counter spread per meter and 15-minute bucket for chosen ids (default all)."""
    t = Tables(spark, tables_dir)
    return C.meter_delta(t.energy_counters, ids).select("time", "meter_id", "delta")


METER_DELTA_SQL = f"""
SELECT {bucket('time', QUARTER)} AS time, meter_id, max(total_kwh) - min(total_kwh) AS delta
FROM energy_counters WHERE isfinite(total_kwh) GROUP BY 1, 2
"""


def water_counter_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean water submeter counter per minute and description."""
    t = Tables(spark, tables_dir)
    return C.water_counter_by_minute(t.water_counters, t.meter_registry).select("time", "description", "total_m3")


_WATER_MINUTES = f"""
  wsub AS (SELECT meter_id, {trim('description')} AS description FROM meter_registry
           WHERE meter_type = 'water' AND NOT is_main),
  wrows AS (SELECT DISTINCT time, meter_id, total_m3 FROM water_counters WHERE isfinite(total_m3)),
  minutes AS (SELECT {bucket('r.time', MINUTE)} AS time, s.description, avg(r.total_m3) AS total_m3
              FROM wrows r JOIN wsub s ON r.meter_id = s.meter_id GROUP BY 1, 2)"""

WATER_COUNTER_BY_MINUTE_SQL = f"""
WITH {_WATER_MINUTES}
SELECT time, description, total_m3 FROM minutes
"""


def water_consumption(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Water used per description for the year, month, week and day to date."""
    t = Tables(spark, tables_dir).between(to_date_start(parse_instant(as_of), "year"), as_of)
    return C.water_consumption(t.water_counters, t.meter_registry, as_of).select("period", "description", "m3")


WATER_CONSUMPTION_SQL = f"""
WITH {_WATER_MINUTES},
  periods AS (SELECT * FROM (VALUES
      ('year', TIMESTAMP '2025-01-01 00:00:00'), ('month', TIMESTAMP '2025-03-01 00:00:00'),
      ('week', TIMESTAMP '2025-03-03 00:00:00'), ('day', TIMESTAMP '2025-03-09 00:00:00')) v(period, start))
SELECT p.period, m.description,
       arg_max(m.total_m3, m.time) - arg_min(m.total_m3, m.time) AS m3
FROM minutes m JOIN periods p ON m.time >= p.start AND m.time <= TIMESTAMP '2025-03-09 22:00:00'
GROUP BY 1, 2
"""


def consumption_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's percentage of the day's electricity use."""
    return C.consumption_share(zone_consumption(spark, tables_dir)).select("time", "zone", "kwh_consumed", "percent")


CONSUMPTION_SHARE_SQL = f"""
WITH z AS ({ZONE_CONSUMPTION_SQL})
SELECT time, zone, kwh_consumed,
       CASE WHEN sum(kwh_consumed) OVER (PARTITION BY time) = 0 THEN NULL
            ELSE 100.0 * kwh_consumed / sum(kwh_consumed) OVER (PARTITION BY time) END AS percent
FROM z
"""


def reset_aware_consumption(spark: SparkSession, tables_dir: str, width: str = "1 hour",
                            chunk: str = "1 hour") -> DataFrame:
    """Additive consumption per meter and bucket from positive counter steps, with resets seen."""
    t = Tables(spark, tables_dir)
    return C.reset_aware_consumption(t.energy_counters, "total_kwh", width, chunk).select(
        "bucket", "meter_id", "consumed", "resets")


RESET_AWARE_CONSUMPTION_SQL = f"""
WITH r AS (SELECT DISTINCT time, meter_id, total_kwh FROM energy_counters WHERE isfinite(total_kwh)),
  s AS (SELECT time, meter_id,
               total_kwh - lag(total_kwh) OVER (PARTITION BY meter_id ORDER BY time, total_kwh) AS step
        FROM r)
SELECT {bucket('time', HOUR)} AS bucket, meter_id,
       coalesce(sum(greatest(step, 0)), 0) AS consumed, CAST(count(*) FILTER (WHERE step < 0) AS INTEGER) AS resets
FROM s GROUP BY 1, 2
"""


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backward step of an electricity or water counter."""
    t = Tables(spark, tables_dir)
    return C.counter_resets(t.energy_counters, "total_kwh", "electricity").unionByName(
        C.counter_resets(t.water_counters, "total_m3", "water"))


def _resets_sql(table: str, value: str, utility: str) -> str:
    return f"""
SELECT '{utility}' AS utility, meter_id, time, prev AS before, {value} AS after, prev - {value} AS drop
FROM (SELECT {bucket('time', 1)} AS time, meter_id, {value},
             lag({value}) OVER (PARTITION BY meter_id ORDER BY time, {value}) AS prev
      FROM (SELECT DISTINCT time, meter_id, {value} FROM {table} WHERE isfinite({value})))
WHERE {value} < prev"""


COUNTER_RESETS_SQL = (_resets_sql("energy_counters", "total_kwh", "electricity") + "\nUNION ALL"
                      + _resets_sql("water_counters", "total_m3", "water"))


def daily_zone_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset-aware daily electricity and water use per zone."""
    t = Tables(spark, tables_dir)
    return C.daily_zone_energy({"electricity": (t.energy_counters, "total_kwh"),
                                "water": (t.water_counters, "total_m3")},
                               t.meter_registry).select("day", "zone", "utility", "consumed", "meters")


def _daily_steps_sql(table: str, value: str, utility: str) -> str:
    return f"""
SELECT CAST({bucket('time', DAY)} AS DATE) AS day, meter_id,
       greatest({value} - lag({value}) OVER (PARTITION BY meter_id ORDER BY time, {value}), 0) AS step,
       '{utility}' AS utility
FROM (SELECT DISTINCT r.time, r.meter_id, r.{value} FROM {table} r
      JOIN meter_registry m ON r.meter_id = m.meter_id AND m.meter_type = '{utility}' AND NOT m.is_main
      WHERE isfinite(r.{value}))"""


DAILY_ZONE_ENERGY_SQL = f"""
WITH steps AS ({_daily_steps_sql('energy_counters', 'total_kwh', 'electricity')}
               UNION ALL {_daily_steps_sql('water_counters', 'total_m3', 'water')})
SELECT s.day, {trim('m.zone')} AS zone, s.utility, coalesce(sum(s.step), 0) AS consumed,
       count(DISTINCT s.meter_id) AS meters
FROM steps s JOIN meter_registry m ON s.meter_id = m.meter_id
GROUP BY 1, 2, 3
"""


def ranked_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electricity zones ranked by total consumption over the whole history."""
    t = Tables(spark, tables_dir)
    return C.ranked_zones(t.energy_counters, t.meter_registry).select("zone", "kwh_consumed", "meters", "rank")


RANKED_ZONES_SQL = f"""
WITH z AS ({ZONE_CONSUMPTION_SQL}),
  tot AS (SELECT zone, sum(kwh_consumed) AS kwh FROM z GROUP BY zone),
  m AS (SELECT {trim('zone')} AS zone, count(*) AS meters FROM meter_registry
        WHERE meter_type = 'electricity' AND NOT is_main GROUP BY 1)
SELECT m.zone, coalesce(tot.kwh, 0) AS kwh_consumed, m.meters,
       CAST(row_number() OVER (ORDER BY coalesce(tot.kwh, 0) DESC, m.zone) AS INTEGER) AS rank
FROM m LEFT JOIN tot ON m.zone = tot.zone
"""
