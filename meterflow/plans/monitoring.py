"""Monitoring jobs: gateway disconnects, collector heartbeats and the two alerts replayed per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import alerts as A
from meterflow.operators import health as H
from meterflow.plans.sqltext import HOUR, bucket, utc
from meterflow.session import fresh_dir
from meterflow.sources.tables import Tables, write_table

LIVE_START = "2025-03-09T22:00:00Z"
LIVE_END = "2025-03-10T00:00:00Z"


def disconnect_series(spark: SparkSession, tables_dir: str, start: str = LIVE_START, end: str = LIVE_END) -> DataFrame:
    """Gateway disconnection series: 1 for a failed attempt, 0 for a successful one."""
    return H.disconnect_series(Tables(spark, tables_dir).gateway_status, start, end)


DISCONNECT_SERIES_SQL = f"""
SELECT {utc('time')} AS time, gateway_name, CASE WHEN is_connected THEN 0 ELSE 1 END AS disconnected
FROM gateway_status
WHERE time >= TIMESTAMPTZ '2025-03-09 22:00:00+00' AND time <= TIMESTAMPTZ '2025-03-10 00:00:00+00'
"""


def gateway_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly connection availability per gateway."""
    return H.gateway_availability(Tables(spark, tables_dir).gateway_status)


GATEWAY_AVAILABILITY_SQL = f"""
SELECT {bucket('time', HOUR)} AS hour, gateway_name, count(*) AS attempts,
       count(*) FILTER (WHERE is_connected) AS connected,
       count(*) FILTER (WHERE is_connected) / count(*) AS availability
FROM gateway_status GROUP BY 1, 2
"""


def daily_gateway_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection attempts and failures per gateway and UTC day, reset at midnight."""
    return H.daily_gateway_failures(Tables(spark, tables_dir).gateway_status)


DAILY_GATEWAY_FAILURES_SQL = f"""
SELECT CAST({bucket('time', 86_400_000_000)} AS DATE) AS day, gateway_name, count(*) AS attempts,
       count(*) FILTER (WHERE NOT is_connected) AS failures
FROM gateway_status GROUP BY 1, 2
"""


def recent_disconnects(spark: SparkSession, tables_dir: str, as_of: str = LIVE_END) -> DataFrame:
    """Failed connection attempts per gateway in the five minutes before as_of."""
    return H.recent_disconnects(Tables(spark, tables_dir).gateway_status, as_of)


RECENT_DISCONNECTS_SQL = """
SELECT gateway_name, count(*) FILTER (WHERE NOT is_connected) AS disconnected_count
FROM gateway_status
WHERE time > TIMESTAMPTZ '2025-03-10 00:00:00+00' - INTERVAL 5 MINUTE AND time <= TIMESTAMPTZ '2025-03-10 00:00:00+00'
GROUP BY gateway_name
"""


def gateway_outage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive failed connection attempts per gateway."""
    return H.gateway_outage_runs(Tables(spark, tables_dir).gateway_status)


GATEWAY_OUTAGE_RUNS_SQL = f"""
WITH r AS (SELECT DISTINCT gateway_name, time, is_connected FROM gateway_status),
 o AS (SELECT *, row_number() OVER w AS pos, lag(is_connected) OVER w AS prev_ok, lead(is_connected) OVER w AS next_ok,
              lead(time) OVER w AS next_time
       FROM r WINDOW w AS (PARTITION BY gateway_name ORDER BY time, is_connected)),
 s AS (SELECT gateway_name, time, pos FROM o WHERE NOT is_connected AND (prev_ok IS NULL OR prev_ok)),
 e AS (SELECT gateway_name, time, pos, next_time FROM o WHERE NOT is_connected AND (next_ok IS NULL OR next_ok)),
 sn AS (SELECT *, row_number() OVER (PARTITION BY gateway_name ORDER BY pos) AS k FROM s),
 en AS (SELECT *, row_number() OVER (PARTITION BY gateway_name ORDER BY pos) AS k FROM e)
SELECT sn.gateway_name, {utc('sn.time')} AS run_start, {utc('en.time')} AS run_end, en.pos - sn.pos + 1 AS failures,
       {utc('en.next_time')} AS recovered_at
FROM sn JOIN en ON sn.gateway_name = en.gateway_name AND sn.k = en.k
"""


def heartbeat_age(spark: SparkSession, tables_dir: str, as_of: str = LIVE_END) -> DataFrame:
    """Seconds since each collector's newest heartbeat at as_of."""
    return H.heartbeat_age(Tables(spark, tables_dir).poll_rounds, as_of)


HEARTBEAT_AGE_SQL = f"""
WITH hb AS (SELECT collector_id, max(ended_at) AS last FROM poll_rounds
            WHERE NOT skipped AND ended_at IS NOT NULL AND ended_at <= TIMESTAMPTZ '2025-03-10 00:00:00+00'
            GROUP BY 1),
 c AS (SELECT DISTINCT collector_id FROM poll_rounds)
SELECT c.collector_id, {utc('hb.last')} AS last_heartbeat,
       (epoch_us(TIMESTAMPTZ '2025-03-10 00:00:00+00') - epoch_us(hb.last)) / 1e6 AS seconds_since_last
FROM c LEFT JOIN hb ON c.collector_id = hb.collector_id
"""


def heartbeat_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector silences: gaps of more than 300 seconds between consecutive heartbeats."""
    return H.heartbeat_outages(Tables(spark, tables_dir).poll_rounds)


HEARTBEAT_OUTAGES_SQL = f"""
WITH hb AS (SELECT DISTINCT collector_id, ended_at AS time FROM poll_rounds WHERE NOT skipped AND ended_at IS NOT NULL),
 p AS (SELECT collector_id, time, lag(time) OVER (PARTITION BY collector_id ORDER BY time) AS prev FROM hb)
SELECT collector_id, {utc('prev')} AS gap_start, {utc('time')} AS gap_end,
       (epoch_us(time) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM p WHERE prev IS NOT NULL AND epoch_us(time) - epoch_us(prev) > 300000000
"""


def gateway_alert(spark: SparkSession, tables_dir: str, start: str = LIVE_START, end: str = LIVE_END) -> DataFrame:
    """Replay the per-gateway disconnection alert minute by minute."""
    return A.gateway_alert(Tables(spark, tables_dir).gateway_status, start, end)


_TICKS = ("ticks AS (SELECT unnest(generate_series(TIMESTAMP '2025-03-09 22:00:00', TIMESTAMP '2025-03-10 00:00:00',"
          " INTERVAL 1 MINUTE)) AS tick)")


def _held(key: str, hold_minutes: int) -> str:
    return f"""
  held AS (SELECT *, max(CASE WHEN NOT breach THEN tick END)
                       OVER (PARTITION BY {key} ORDER BY tick ROWS UNBOUNDED PRECEDING) AS last_clear,
                     min(tick) OVER (PARTITION BY {key} ORDER BY tick ROWS UNBOUNDED PRECEDING) AS first_tick
           FROM ev),
  st AS (SELECT {key}, tick, CASE WHEN no_data THEN 'NoData' WHEN NOT breach THEN 'Normal'
               WHEN tick - coalesce(last_clear + INTERVAL 1 MINUTE, first_tick) >= INTERVAL {hold_minutes} MINUTE
               THEN 'Alerting' ELSE 'Pending' END AS state FROM held)"""


GATEWAY_ALERT_STATES = f"""
  {_TICKS},
  g AS (SELECT DISTINCT gateway_name FROM gateway_status),
  f AS (SELECT gateway_name, {utc('time')} AS time FROM gateway_status WHERE NOT is_connected),
  ev AS (SELECT g.gateway_name, t.tick, false AS no_data,
                EXISTS (SELECT 1 FROM f WHERE f.gateway_name = g.gateway_name AND f.time > t.tick - INTERVAL 5 MINUTE
                        AND f.time <= t.tick) AS breach
         FROM g, ticks t),
  {_held('gateway_name', 1)}"""

GATEWAY_ALERT_SQL = f"WITH {GATEWAY_ALERT_STATES}\nSELECT gateway_name, tick, state FROM st"


def heartbeat_alert(spark: SparkSession, tables_dir: str, start: str = LIVE_START, end: str = LIVE_END) -> DataFrame:
    """Replay the collector silence alert minute by minute."""
    return A.heartbeat_alert(Tables(spark, tables_dir).poll_rounds, start, end)


HEARTBEAT_ALERT_STATES = f"""
  {_TICKS},
  c AS (SELECT DISTINCT collector_id FROM poll_rounds),
  hb AS (SELECT collector_id, {utc('ended_at')} AS time FROM poll_rounds WHERE NOT skipped AND ended_at IS NOT NULL),
  lastb AS (SELECT c.collector_id, t.tick,
                   (SELECT max(hb.time) FROM hb WHERE hb.collector_id = c.collector_id AND hb.time <= t.tick) AS last
            FROM c, ticks t),
  ev AS (SELECT collector_id, tick, last IS NULL AS no_data,
                coalesce(epoch_us(tick) - epoch_us(last) > 300000000, false) AS breach FROM lastb),
  {_held('collector_id', 2)}"""

HEARTBEAT_ALERT_SQL = f"WITH {HEARTBEAT_ALERT_STATES}\nSELECT collector_id, tick, state FROM st"


def _alert_states(spark: SparkSession, tables_dir: str, start: str, end: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return (A.as_instances(A.heartbeat_alert(t.poll_rounds, start, end), A.HEARTBEAT_ALERT, "collector_id")
            .unionByName(A.as_instances(A.gateway_alert(t.gateway_status, start, end), A.GATEWAY_ALERT,
                                        "gateway_name")))


def alert_transitions(spark: SparkSession, tables_dir: str, start: str = LIVE_START, end: str = LIVE_END) -> DataFrame:
    """State changes of both monitoring alerts per instance."""
    return A.alert_transitions(_alert_states(spark, tables_dir, start, end))


_BOTH_STATES = f"""
  hs AS (WITH {HEARTBEAT_ALERT_STATES} SELECT 'collector_heartbeat' AS alert, collector_id AS instance, tick, state
         FROM st),
  gs AS (WITH {GATEWAY_ALERT_STATES} SELECT 'gateway_disconnect' AS alert, gateway_name AS instance, tick, state
         FROM st),
  allst AS (SELECT * FROM hs UNION ALL SELECT * FROM gs)"""

ALERT_TRANSITIONS_SQL = f"""
WITH {_BOTH_STATES},
  ch AS (SELECT alert, instance, tick, state,
                coalesce(lag(state) OVER (PARTITION BY alert, instance ORDER BY tick), 'Normal') AS prev FROM allst)
SELECT alert, instance, tick AS time, prev AS from_state, state AS to_state FROM ch WHERE state <> prev
"""


def alert_digest(spark: SparkSession, tables_dir: str, start: str = LIVE_START, end: str = LIVE_END,
                 sink_dir: str | None = None) -> DataFrame:
    """Notification digest at the last tick, written to a table sink and returned from it."""
    digest = A.alert_digest(_alert_states(spark, tables_dir, start, end))
    return write_table(digest, sink_dir or fresh_dir(spark, "alert_digest"))


ALERT_DIGEST_SQL = f"""
WITH {_BOTH_STATES},
  per AS (SELECT alert, instance, arg_max(state, tick) AS now, bool_or(state = 'Alerting') AS ever
          FROM allst GROUP BY 1, 2),
  s AS (SELECT alert, instance, CASE WHEN now = 'Alerting' THEN 'firing'
                                     WHEN now = 'Normal' AND ever THEN 'resolved' END AS status FROM per)
SELECT alert, status, list_sort(list(instance)) AS instances, CAST(count(*) AS INTEGER) AS instance_count
FROM s WHERE status IS NOT NULL GROUP BY 1, 2
"""


def disconnect_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the sliding five-minute disconnect counts (the streaming job's oracle)."""
    return H.disconnect_window_counts(Tables(spark, tables_dir).gateway_status)


DISCONNECT_WINDOW_COUNTS_SQL = f"""
WITH s AS (SELECT gateway_name, epoch_us(time) AS us, is_connected FROM gateway_status),
 e AS (SELECT gateway_name, is_connected,
              unnest(generate_series(0, 4)) AS k,
              CASE WHEN us % 60000000 = 0 THEN us ELSE us - us % 60000000 + 60000000 END AS first_end FROM s)
SELECT make_timestamp(first_end + k * 60000000) AS window_end, gateway_name, count(*) AS attempts,
       count(*) FILTER (WHERE NOT is_connected) AS disconnected_count
FROM e GROUP BY 1, 2
"""
