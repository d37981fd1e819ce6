"""Streaming alert evaluation with per-instance state and event-time timeouts.

Each alert instance (a collector, a gateway) keeps a small state: the next tick
to evaluate, the facts needed to judge it (newest heartbeat, or failures of the
last window), the start of the current breach and the last state. A tick is
evaluated once the stream's event-time watermark has passed it, so heartbeats
that arrive a little out of order are still taken into account; the timeout
is set to the next tick, so an instance is evaluated even when it sends
nothing - silence is exactly when the heartbeat alert must fire.

The clock that moves the watermark is part of the input: status rows of all
instances plus clock rows (instance null). Live, the clock is :func:`live_clock`, and
ticks have no end; a replay lands one clock row past its end.
Output rows are (instance, tick, state, from_state) for every evaluated tick,
written to a file sink that commits exactly once per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterflow.functions.timefns import MINUTE_US, parse_instant, whole_minutes

STATE_OUT = "tick_us long, state string, from_state string"
_US = 1_000_000


def _us(value) -> int:
    return int(parse_instant(value).timestamp() * _US) if not isinstance(value, int) else value


def _times(series: pd.Series) -> list[int]:
    return [int(v) for v in series.dropna()]


def _encode(values: list[int]) -> str:
    return ",".join(str(v) for v in values)


def _decode(text: str | None) -> list[int]:
    return [int(v) for v in text.split(",")] if text else []


def _watermark_us(state: GroupState) -> int:
    try:
        return int(state.getCurrentWatermarkMs()) * 1000
    except Exception:
        return 0


def _ticks(start, end) -> tuple[int, int]:
    """The first and the last tick; without an end, one that no clock reaches."""
    first, last = whole_minutes(start, end or start)
    return first, last if end else 1 << 62


def _limit(state: GroupState, end_us: int) -> int:
    wm = _watermark_us(state)
    return min(end_us, wm - wm % MINUTE_US)


def _schedule(state: GroupState, next_tick: int, end_us: int) -> None:
    if next_tick <= end_us:
        wm_ms = _watermark_us(state) // 1000
        state.setTimeoutTimestamp(max(next_tick // 1000 - 1, wm_ms + 1))


def heartbeat_states(start, end=None, max_age_s: float = 300.0, hold_minutes: int = 2):
    """State function for the silence alert; input column heartbeat_us (epoch micros, nullable)."""
    start_us, end_us = _ticks(start, end)
    hold_us, age_us = hold_minutes * 60 * _US, int(max_age_s * _US)

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            for _ in pdfs:
                pass
            return
        if state.exists:
            next_tick, last_hb, buf, run_start, prev = state.get
            last_hb = None if pd.isna(last_hb) else int(last_hb)
            run_start = None if pd.isna(run_start) else int(run_start)
            pending = _decode(buf)
        else:
            next_tick, last_hb, pending, run_start, prev = start_us, None, [], None, "Normal"
        if not state.hasTimedOut:
            for pdf in pdfs:
                pending.extend(t for t in _times(pdf["heartbeat_us"]) if last_hb is None or t > last_hb)
        pending = sorted(set(pending))
        limit = _limit(state, end_us)
        rows = []
        while next_tick <= limit:
            while pending and pending[0] <= next_tick:
                last_hb = pending.pop(0) if last_hb is None else max(last_hb, pending.pop(0))
            if last_hb is None:
                st, run_start = "NoData", None
            elif next_tick - last_hb > age_us:
                run_start = next_tick if run_start is None else run_start
                st = "Alerting" if next_tick - run_start >= hold_us else "Pending"
            else:
                st, run_start = "Normal", None
            rows.append((key[0], next_tick, st, prev))
            prev = st
            next_tick += MINUTE_US
        state.update((next_tick, last_hb, _encode(pending), run_start, prev))
        _schedule(state, next_tick, end_us)
        if rows:
            yield pd.DataFrame(rows, columns=["instance", "tick_us", "state", "from_state"])

    return fn


def gateway_states(start, end=None, window_minutes: int = 5, hold_minutes: int = 1):
    """State function for the disconnection alert; input column failure_us (epoch micros of a failure, else null)."""
    start_us, end_us = _ticks(start, end)
    hold_us, win_us = hold_minutes * 60 * _US, window_minutes * 60 * _US

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            for _ in pdfs:
                pass
            return
        if state.exists:
            next_tick, buf, run_start, prev = state.get
            run_start = None if pd.isna(run_start) else int(run_start)
            failures = _decode(buf)
        else:
            next_tick, failures, run_start, prev = start_us, [], None, "Normal"
        if not state.hasTimedOut:
            for pdf in pdfs:
                failures.extend(_times(pdf["failure_us"]))
        failures = sorted(set(failures))
        limit = _limit(state, end_us)
        rows = []
        while next_tick <= limit:
            breach = any(next_tick - win_us < f <= next_tick for f in failures)
            if breach:
                run_start = next_tick if run_start is None else run_start
                st = "Alerting" if next_tick - run_start >= hold_us else "Pending"
            else:
                st, run_start = "Normal", None
            rows.append((key[0], next_tick, st, prev))
            prev = st
            next_tick += MINUTE_US
            failures = [f for f in failures if f > next_tick - win_us]
        state.update((next_tick, _encode(failures), run_start, prev))
        _schedule(state, next_tick, end_us)
        if rows:
            yield pd.DataFrame(rows, columns=["instance", "tick_us", "state", "from_state"])

    return fn


def heartbeat_events(rounds: DataFrame) -> DataFrame:
    """Round rows as alert input: event time is the round start, heartbeat its end if it completed."""
    hb = F.when(~F.col("skipped") & F.col("ended_at").isNotNull(), F.unix_micros("ended_at"))
    return rounds.select(F.col("collector_id").alias("instance"), F.col("started_at").alias("event_time"),
                         hb.alias("heartbeat_us"))


def status_events(status: DataFrame) -> DataFrame:
    """Gateway status rows as alert input: event time and whether the attempt failed."""
    return status.select(F.col("gateway_name").alias("instance"), F.col("time").alias("event_time"),
                         F.when(~F.col("is_connected"), F.unix_micros("time")).alias("failure_us"))


def clock_events(clock: DataFrame, like: DataFrame) -> DataFrame:
    """Clock rows (column ``time``) shaped like the alert input, with a null instance."""
    cols = [F.lit(None).cast("string").alias("instance"), F.col("time").alias("event_time")]
    cols += [F.lit(None).cast(like.schema[c].dataType).alias(c) for c in like.columns if c not in ("instance",
                                                                                                  "event_time")]
    return clock.select(*cols)


def alert_stream(events: DataFrame, clock: DataFrame, state_fn, state_schema: str,
                 lateness: str) -> DataFrame:
    """Per-instance tick states from a stream of events plus clock rows."""
    both = events.unionByName(clock_events(clock, events)).withWatermark("event_time", lateness)
    out_schema = f"instance string, {STATE_OUT}"
    states = both.groupBy("instance").applyInPandasWithState(
        state_fn, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)
    return states.select("instance", F.timestamp_micros("tick_us").alias("tick"), "state", "from_state")


HEARTBEAT_STATE = "next_tick long, last_hb long, pending string, run_start long, prev string"
GATEWAY_STATE = "next_tick long, failures string, run_start long, prev string"


def live_clock(spark: SparkSession) -> DataFrame:
    """One row a second with the current time, for as long as the query runs."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("time"))


def alert_changes(states: DataFrame, alert: str, instance: str) -> DataFrame:
    """The ticks at which an instance starts or stops alerting."""
    fired, before = F.col("state") == "Alerting", F.col("from_state") == "Alerting"
    return states.where(fired != before).select("tick", F.lit(alert).alias("alert"), F.col(instance).alias("instance"), fired.alias("fired"))


def notifications(changes: DataFrame) -> DataFrame:
    """One row per tick and alert with a change: the instances that ``fired`` and those that ``resolved``."""
    def listed(chosen):
        return F.sort_array(F.collect_set(F.when(chosen, F.col("instance"))))

    return changes.groupBy("tick", "alert").agg(listed(F.col("fired")).alias("fired"), listed(~F.col("fired")).alias("resolved"))
