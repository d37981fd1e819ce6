"""Dashboard jobs: raw series, latest values, legends, bands, pick lists and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import trimmed
from meterflow.functions.timefns import PERIODS, period_bounds
from meterflow.operators import reports as R
from meterflow.operators import series as S
from meterflow.plans.sqltext import DAY, HOUR, bucket, trim, utc
from meterflow.session import fresh_dir
from meterflow.sources.tables import Tables, write_table

HISTORY_START = "2025-03-03T00:00:00Z"
HISTORY_END = "2025-03-10T00:00:00Z"
REPORT_AS_OF = "2025-03-09T22:00:00Z"
WATER_PANEL_IDS = ("W-0000-IN1", "W-0000-IN2", "W-0000-DYE1", "W-0000-BOIL1")
FLOW_BANDS = ((float("-inf"), "below_zero"), (0.0, "idle"), (0.001, "flowing"))
ORDER_KEYS = ("time", "meter_id", "power_kw", "voltage", "current_a", "power_factor")


def range_scan(spark: SparkSession, tables_dir: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """Raw power, water flow and steam flow in a closed range, as one long table."""
    t = Tables(spark, tables_dir).between(start, end)
    return S.range_scan({"power_kw": (t.power_readings, "power_kw"),
                         "flow_rate_m3h": (t.water_readings, "flow_rate_m3h"),
                         "flow_rate_kgh": (t.steam_readings, "flow_rate_kgh")}, start, end)


_CLOSED = f"time >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND time <= TIMESTAMPTZ '2025-03-10 00:00:00+00'"

RANGE_SCAN_SQL = f"""
SELECT 'power_kw' AS series, {utc('time')} AS time, meter_id, power_kw AS value FROM power_readings WHERE {_CLOSED}
UNION ALL
SELECT 'flow_rate_m3h', {utc('time')}, meter_id, flow_rate_m3h FROM water_readings WHERE {_CLOSED}
UNION ALL
SELECT 'flow_rate_kgh', {utc('time')}, meter_id, flow_rate_kgh FROM steam_readings WHERE {_CLOSED}
"""


def meter_detail(spark: SparkSession, tables_dir: str, pattern: str = "", fields: list[str] | None = None,
                 start: str = HISTORY_START, end: str = HISTORY_END, table: str = "power_readings") -> DataFrame:
    """Chosen fields of meters whose id contains a pattern, from any history table such as ``energy_counters``."""
    return S.meter_detail(Tables(spark, tables_dir).between(start, end)[table], pattern, fields, start, end)


METER_DETAIL_SQL = f"""
SELECT {utc('time')} AS time, meter_id, power_kw, voltage, current_a, power_factor
FROM power_readings WHERE {_CLOSED}
"""


def power_factor_series(spark: SparkSession, tables_dir: str, pattern: str = "",
                        start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """Signed and absolute power factor beside power."""
    return S.power_factor_series(Tables(spark, tables_dir).between(start, end).power_readings, pattern, start, end)


POWER_FACTOR_SERIES_SQL = f"""
SELECT {utc('time')} AS time, meter_id, power_kw, power_factor, abs(power_factor) AS abs_power_factor
FROM power_readings WHERE {_CLOSED}
"""


def last_non_null(spark: SparkSession, tables_dir: str, start: str = HISTORY_START,
                  end: str = HISTORY_END) -> DataFrame:
    """Per meter, the newest usable value of each gauge field in a range."""
    return S.last_non_null(S.in_range(Tables(spark, tables_dir).between(start, end).power_readings, start, end))


def _newest_usable(c: str) -> str:
    return f"first({c} ORDER BY time DESC, {c} DESC) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS {c}"


LAST_NON_NULL_SQL = f"""
SELECT meter_id, {_newest_usable('power_kw')}, {_newest_usable('voltage')}, {_newest_usable('current_a')},
       {_newest_usable('power_factor')}
FROM power_readings WHERE {_CLOSED} GROUP BY meter_id
"""


def series_summary(spark: SparkSession, tables_dir: str, start: str = HISTORY_START,
                   end: str = HISTORY_END) -> DataFrame:
    """Legend statistics per electricity meter power series."""
    return S.series_summary(S.in_range(Tables(spark, tables_dir).between(start, end).power_readings, start, end))


SERIES_SUMMARY_SQL = f"""
SELECT meter_id, min(power_kw) AS min_kw, max(power_kw) AS max_kw, avg(power_kw) AS mean_kw,
       sum(power_kw) AS sum_kw, first(power_kw ORDER BY time DESC, power_kw DESC) AS last_kw, count(*) AS points
FROM (SELECT DISTINCT * FROM power_readings WHERE {_CLOSED}) GROUP BY meter_id
"""


def split_series(spark: SparkSession, tables_dir: str, by: str = "meter", keys: list[str] | None = None) -> DataFrame:
    """One row per minute and one column per series, named by its key.

    ``by="meter"`` shows the mean power of electricity meters, ``by="gateway"``
    whether a connection attempt failed. ``keys`` chooses series; without it every
    key found in the readings gets a column, registered or not.
    """
    t = Tables(spark, tables_dir)
    if by == "gateway":
        series, key, value, agg = t.gateway_status.withColumn("failed", (~F.col("is_connected")).cast("int")), "gateway_name", "failed", "max"
    else:
        series, key, value, agg = t.power_readings, "meter_id", "power_kw", "avg"
    if keys is None:  # the columns of the result, so their names have to be known here
        keys = sorted(r[0] for r in series.select(key).distinct().collect())
    return S.split_series(series.where(F.col(key).isin(keys)), key, value, keys, agg=agg)


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electricity gauge rows in display order, numbered."""
    out = S.ordered_series(Tables(spark, tables_dir).power_readings, ORDER_KEYS)
    return out.select("seq", "time", "meter_id", "power_kw", "voltage", "current_a", "power_factor")


ORDERED_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY time, meter_id, power_kw, voltage, current_a, power_factor) AS seq,
       {utc('time')} AS time, meter_id, power_kw, voltage, current_a, power_factor
FROM power_readings
"""


def threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour band of each water flow reading."""
    return S.threshold_bands(Tables(spark, tables_dir).water_readings, "flow_rate_m3h", FLOW_BANDS)


THRESHOLD_BANDS_SQL = f"""
SELECT {utc('time')} AS time, meter_id, flow_rate_m3h,
       CASE WHEN isnan(flow_rate_m3h) THEN NULL WHEN flow_rate_m3h >= 0.001 THEN 'flowing'
            WHEN flow_rate_m3h >= 0 THEN 'idle' ELSE 'below_zero' END AS band
FROM water_readings
"""


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest electricity gauge reading of every meter, however old."""
    return S.latest_reading(Tables(spark, tables_dir).power_readings)


LATEST_READING_SQL = f"""
SELECT meter_id, {utc('time')} AS time, power_kw, voltage, current_a, power_factor FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id
      ORDER BY time DESC, power_kw DESC, voltage DESC, current_a DESC, power_factor DESC) AS rn
  FROM power_readings) WHERE rn = 1
"""


def water_snapshot(spark: SparkSession, tables_dir: str, ids: tuple[str, ...] = WATER_PANEL_IDS) -> DataFrame:
    """One wide row with the latest flow of four chosen water meters."""
    return S.water_snapshot(Tables(spark, tables_dir).water_readings, ids)


WATER_SNAPSHOT_SQL = "WITH latest AS (SELECT meter_id, first(flow_rate_m3h ORDER BY time DESC, flow_rate_m3h DESC) AS f " \
    "FROM water_readings GROUP BY meter_id)\nSELECT " + ", ".join(
        f"max(CASE WHEN meter_id = '{i}' THEN f END) AS meter_{k}_m3h" for k, i in enumerate(WATER_PANEL_IDS, 1)) + \
    " FROM latest"


def stale_meters(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                 threshold_minutes: float = 15) -> DataFrame:
    """Registered meters whose newest gauge reading is older than a threshold at as_of, or missing."""
    t = Tables(spark, tables_dir)
    return S.stale_meters(t.meter_registry, {"electricity": t.power_readings, "water": t.water_readings,
                                             "steam": t.steam_readings}, as_of, threshold_minutes * 60)


STALE_METERS_SQL = f"""
WITH g AS (
  SELECT 'electricity' AS meter_type, meter_id, time FROM power_readings
  UNION ALL SELECT 'water', meter_id, time FROM water_readings
  UNION ALL SELECT 'steam', meter_id, time FROM steam_readings),
 last AS (SELECT meter_type, meter_id, max(time) AS last_time FROM g
          WHERE time <= TIMESTAMPTZ '2025-03-09 22:00:00+00' GROUP BY 1, 2),
 j AS (SELECT r.meter_id, r.meter_type, l.last_time,
              (epoch_us(TIMESTAMPTZ '2025-03-09 22:00:00+00') - epoch_us(l.last_time)) / 1e6 AS age_seconds
       FROM meter_registry r LEFT JOIN last l ON r.meter_id = l.meter_id AND r.meter_type = l.meter_type)
SELECT meter_id, meter_type, {utc('last_time')} AS last_time, age_seconds FROM j
WHERE last_time IS NULL OR age_seconds > 900
"""


def enrich_readings(spark: SparkSession, tables_dir: str, zones: list[str] | None = None) -> DataFrame:
    """Electricity gauge readings joined to meter attributes."""
    t = Tables(spark, tables_dir)
    return S.enrich_readings(t.power_readings, t.meter_registry, zones)


ENRICH_READINGS_SQL = f"""
SELECT {utc('p.time')} AS time, p.meter_id, p.power_kw, p.voltage, p.current_a, p.power_factor,
       m.meter_type, m.gateway, {trim('m.zone')} AS zone, m.is_main, m.description
FROM power_readings p JOIN meter_registry m ON p.meter_id = m.meter_id
"""


def submeters_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry flag and the id patterns as main-feed filters, side by side per meter."""
    t = Tables(spark, tables_dir)
    return S.submeters_only(t.power_readings, t.meter_registry)


SUBMETERS_ONLY_SQL = """
SELECT p.meter_id, count(*) AS rows, coalesce(bool_and(NOT m.is_main), false) AS kept_by_flag,
       (p.meter_id NOT LIKE '%ATS%' AND p.meter_id NOT LIKE '%IN%') AS kept_by_pattern
FROM power_readings p LEFT JOIN meter_registry m ON p.meter_id = m.meter_id
GROUP BY p.meter_id
"""


def meter_list(spark: SparkSession, tables_dir: str, meter_type: str = "electricity", n: int = 50) -> DataFrame:
    """A bounded pick list of meters of one type."""
    return S.meter_list(Tables(spark, tables_dir).meter_registry, meter_type, n)


METER_LIST_SQL = """
SELECT meter_id, description FROM meter_registry WHERE meter_type = 'electricity' ORDER BY meter_id LIMIT 50
"""


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted selector lists: electricity zones with and without main feeds, register fields."""
    t = Tables(spark, tables_dir)
    elec = t.meter_registry.where(F.col("meter_type") == "electricity")
    return S.distinct_values({
        "submeter_zones": elec.where(~F.col("is_main")).select(trimmed("zone").alias("value")),
        "all_zones": elec.select(trimmed("zone").alias("value")),
        "register_fields": t.register_map.select(F.col("field").alias("value")),
    })


DISTINCT_VALUES_SQL = f"""
WITH l AS (
  SELECT DISTINCT 'submeter_zones' AS list_name, {trim('zone')} AS value FROM meter_registry
    WHERE meter_type = 'electricity' AND NOT is_main
  UNION SELECT DISTINCT 'all_zones', {trim('zone')} FROM meter_registry WHERE meter_type = 'electricity'
  UNION SELECT DISTINCT 'register_fields', field FROM register_map)
SELECT list_name, value, CAST(row_number() OVER (PARTITION BY list_name ORDER BY value) AS INTEGER) AS position FROM l
"""


def power_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of power per electricity meter."""
    return S.power_quantiles_daily(Tables(spark, tables_dir).power_readings)


def reading_gaps(spark: SparkSession, tables_dir: str, threshold_minutes: float = 30) -> DataFrame:
    """Holes in each electricity meter's gauge history longer than a threshold."""
    return S.reading_gaps(Tables(spark, tables_dir).power_readings, threshold_minutes * 60)


READING_GAPS_SQL = f"""
SELECT meter_id, {utc('prev')} AS gap_start, {utc('time')} AS gap_end,
       (epoch_us(time) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (SELECT meter_id, time, lag(time) OVER (PARTITION BY meter_id ORDER BY time) AS prev
      FROM (SELECT DISTINCT meter_id, time FROM power_readings))
WHERE prev IS NOT NULL AND epoch_us(time) - epoch_us(prev) > 1800000000
"""


def pair_gauge_counter(spark: SparkSession, tables_dir: str, tolerance_s: float = 1.0) -> DataFrame:
    """Each electricity counter reading with the gauge reading taken with it (as-of, 1 s tolerance)."""
    t = Tables(spark, tables_dir)
    return S.pair_gauge_counter(t.energy_counters, t.power_readings, tolerance_s)


PAIR_GAUGE_COUNTER_SQL = f"""
WITH c AS (SELECT DISTINCT meter_id, time AS counter_time, total_kwh FROM energy_counters),
 g AS (SELECT DISTINCT meter_id, time AS gauge_time, power_kw FROM power_readings),
 j AS (SELECT c.meter_id, c.counter_time, c.total_kwh, g.gauge_time, g.power_kw,
              row_number() OVER (PARTITION BY c.meter_id, c.counter_time, c.total_kwh
                                 ORDER BY g.gauge_time DESC NULLS LAST, g.power_kw DESC NULLS LAST) AS rn
       FROM c LEFT JOIN g ON c.meter_id = g.meter_id AND g.gauge_time <= c.counter_time
                         AND g.gauge_time >= c.counter_time - INTERVAL 1 SECOND)
SELECT meter_id, {utc('counter_time')} AS counter_time, total_kwh, {utc('gauge_time')} AS gauge_time, power_kw
FROM j WHERE rn = 1
"""


def _tables_of_periods(spark: SparkSession, tables_dir: str, as_of: str, periods: tuple[str, ...],
                       tz: str = "UTC") -> Tables:
    """The tables, without days outside the calendar periods."""
    bounds = [b for b in (period_bounds(p, as_of, tz) for p in periods) if b]
    return Tables(spark, tables_dir).between(min((b[0] for b in bounds), default=None), max((b[1] for b in bounds), default=None))


def restrict_to_period(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                       periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Electricity counter rows inside each named calendar period, with bounds and buckets."""
    return R.restrict_to_period(_tables_of_periods(spark, tables_dir, as_of, periods).energy_counters, as_of, periods)


# Period bounds for as_of 2025-03-09 22:00 UTC (a Sunday).
_PERIODS = """(VALUES
    ('today', TIMESTAMP '2025-03-09 00:00:00', TIMESTAMP '2025-03-10 00:00:00', true),
    ('this_week', TIMESTAMP '2025-03-03 00:00:00', TIMESTAMP '2025-03-10 00:00:00', false),
    ('this_month', TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-04-01 00:00:00', false),
    ('last_week', TIMESTAMP '2025-02-24 00:00:00', TIMESTAMP '2025-03-03 00:00:00', false),
    ('last_month', TIMESTAMP '2025-02-01 00:00:00', TIMESTAMP '2025-03-01 00:00:00', false)
  ) p(period, range_start, range_end, hourly)"""

RESTRICT_TO_PERIOD_SQL = f"""
SELECT p.period, p.range_start, p.range_end,
       CASE WHEN p.hourly THEN {bucket('c.time', HOUR)} ELSE {bucket('c.time', DAY)} END AS bucket,
       {utc('c.time')} AS time, c.meter_id, c.total_kwh
FROM energy_counters c JOIN {_PERIODS}
  ON {utc('c.time')} >= p.range_start AND {utc('c.time')} < p.range_end
"""


def period_report(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                  zones: list[str] | None = None, tz: str = "UTC") -> DataFrame:
    """Electricity report per submeter and calendar bucket for the five periods."""
    t = _tables_of_periods(spark, tables_dir, as_of, PERIODS, tz)
    return R.period_report(t.energy_counters, t.meter_registry, as_of, zones=zones, tz=tz).select(
        "period", "time", "meter_id", "description", "value")


PERIOD_REPORT_SQL = f"""
WITH r AS ({RESTRICT_TO_PERIOD_SQL})
SELECT r.period, r.bucket AS time, r.meter_id, m.description, max(r.total_kwh) - min(r.total_kwh) AS value
FROM r JOIN meter_registry m ON r.meter_id = m.meter_id AND m.meter_type = 'electricity' AND NOT m.is_main
WHERE isfinite(r.total_kwh)
GROUP BY 1, 2, 3, 4
"""


def report_matrix(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """This week's electricity report per day and meter, with a total row per meter."""
    t = _tables_of_periods(spark, tables_dir, as_of, ("this_week",))
    cells = R.period_report(t.energy_counters, t.meter_registry, as_of, periods=("this_week",))
    return R.report_matrix(cells)


REPORT_MATRIX_SQL = f"""
WITH cells AS (SELECT time, meter_id, description, value FROM ({PERIOD_REPORT_SQL}) WHERE period = 'this_week')
SELECT time, meter_id, description, value FROM cells
UNION ALL
SELECT NULL, meter_id, description, sum(value) FROM cells GROUP BY meter_id, description
"""


def electricity_report_sheet(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, period: str = "last_week",
                             zones: list[str] | None = None, tz: str = "Asia/Taipei",
                             out_dir: str | None = None) -> DataFrame:
    """One period's electricity report by local calendar, published as a CSV sheet under ``out_dir``; returns its cells."""
    t = _tables_of_periods(spark, tables_dir, as_of, (period,), tz)
    cells = R.period_report(t.energy_counters, t.meter_registry, as_of, (period,), zones, tz)
    out = out_dir or fresh_dir(spark, "report-sheet")
    stored = write_table(R.named_series(R.report_matrix(cells)), f"{out}/cells")
    R.report_lines(stored, tz).write.mode("overwrite").csv(f"{out}/sheet", header=True)
    return stored


# The local week before 2025-03-09 22:00 UTC, which is a Monday morning in Taipei (UTC+8).
_LOCAL_DAY = "make_timestamp(epoch_us(time) - (epoch_us(time) + 28800000000) % 86400000000)"

ELECTRICITY_REPORT_SHEET_SQL = f"""
WITH cells AS (SELECT {_LOCAL_DAY} AS time, meter_id, {trim('description')} AS name, max(total_kwh) - min(total_kwh) AS value
               FROM energy_counters JOIN meter_registry USING (meter_id)
               WHERE meter_type = 'electricity' AND NOT is_main AND isfinite(total_kwh)
                 AND time >= TIMESTAMPTZ '2025-03-02 16:00:00+00' AND time < TIMESTAMPTZ '2025-03-09 16:00:00+00'
               GROUP BY 1, 2, 3),
  shared AS (SELECT name, count(DISTINCT meter_id) AS meters FROM cells GROUP BY 1),
  sheet AS (SELECT * FROM cells UNION ALL SELECT NULL, meter_id, name, sum(value) FROM cells GROUP BY 2, 3)
SELECT time, meter_id, CASE WHEN meters > 1 THEN name || ' (' || meter_id || ')' ELSE name END AS series, value
FROM sheet JOIN shared USING (name)
"""
