"""Alert replay: per-minute evaluation, hold periods, transitions and the notification digest.

An alert instance is evaluated on every tick (whole minute). A breach that has
lasted less than the hold period is ``Pending``, then ``Alerting``; a clear
tick is ``Normal``. The silence alert reports ``NoData`` before an instance's
first heartbeat. Ticks are generated per instance with ``sequence`` +
``explode`` (no cross join); windows are per instance over ticks, so their
size is set by the replay range, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timefns import MINUTE_US, minute_ticks, seconds_between, ts_lit
from meterflow.operators.health import heartbeats

HEARTBEAT_ALERT = "collector_heartbeat"
GATEWAY_ALERT = "gateway_disconnect"


def tick_grid(instances: DataFrame, key: str, start, end) -> DataFrame:
    """One row per (instance, tick) for every whole minute in [start, end]."""
    return instances.select(key).distinct().select(key, F.explode(minute_ticks(start, end)).alias("tick"))


def ceil_minute(col: Column) -> Column:
    """The first whole UTC minute at or after a timestamp."""
    us = F.unix_micros(col)
    rem = F.pmod(us, F.lit(MINUTE_US))
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + F.lit(MINUTE_US)))


def hold_states(evaluated: DataFrame, key: str, hold_minutes: int) -> DataFrame:
    """Add ``state`` from a boolean ``breach`` (and optional ``no_data``) per (key, tick).

    A run is a maximal sequence of consecutive breach ticks; a breach tick less
    than ``hold_minutes`` after its run's first tick is Pending, later ones Alerting.
    """
    w = Window.partitionBy(key).orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    last_clear = F.max(F.when(~F.col("breach"), F.col("tick"))).over(w)
    first_tick = F.min("tick").over(w)
    run_start = F.coalesce(last_clear + F.expr("INTERVAL 1 MINUTE"), first_tick)
    held = seconds_between(F.col("tick"), run_start) >= F.lit(hold_minutes * 60.0)
    state = F.when(F.col("breach"), F.when(held, "Alerting").otherwise("Pending")).otherwise("Normal")
    if "no_data" in evaluated.columns:
        state = F.when(F.col("no_data"), F.lit("NoData")).otherwise(state)
    return evaluated.withColumn("state", state)


def gateway_alert(status: DataFrame, start, end, window_minutes: int = 5, hold_minutes: int = 1) -> DataFrame:
    """Per (gateway_name, tick): breach when a failure lies in (tick - window, tick]."""
    lo = ts_lit(start) - F.expr(f"INTERVAL {window_minutes} MINUTES")
    failures = status.where(~F.col("is_connected") & (F.col("time") > lo) & (F.col("time") <= ts_lit(end)))
    # A failure at t counts at ticks ceil(t) .. ceil(t) + window - 1 minute.
    first = ceil_minute(F.col("time"))
    hits = (failures.select("gateway_name", F.explode(F.sequence(
        first, first + F.expr(f"INTERVAL {window_minutes - 1} MINUTES"), F.expr("INTERVAL 1 MINUTE"))).alias("tick"))
        .groupBy("gateway_name", "tick").agg(F.count(F.lit(1)).alias("failures")))
    grid = tick_grid(status, "gateway_name", start, end)
    evaluated = grid.join(hits, ["gateway_name", "tick"], "left").withColumn(
        "breach", F.coalesce(F.col("failures") > 0, F.lit(False)))
    return hold_states(evaluated, "gateway_name", hold_minutes).select("gateway_name", "tick", "state")


def heartbeat_alert(rounds: DataFrame, start, end, max_age_s: float = 300.0, hold_minutes: int = 2) -> DataFrame:
    """Per (collector_id, tick): NoData before the first heartbeat, breach when the
    newest heartbeat at or before the tick is more than ``max_age_s`` old."""
    beats = heartbeats(rounds).where(F.col("time") <= ts_lit(end))
    # Newest heartbeat per collector and first tick it is visible at (earlier ones fold into the first tick).
    slot = F.greatest(ceil_minute(F.col("time")), ts_lit(start))
    per_slot = beats.groupBy("collector_id", slot.alias("tick")).agg(F.max("time").alias("_hb"))
    grid = tick_grid(rounds, "collector_id", start, end)
    w = Window.partitionBy("collector_id").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    evaluated = (grid.join(per_slot, ["collector_id", "tick"], "left")
                 .withColumn("last_heartbeat", F.max("_hb").over(w))
                 .withColumn("no_data", F.col("last_heartbeat").isNull())
                 .withColumn("breach", F.coalesce(
                     seconds_between(F.col("tick"), F.col("last_heartbeat")) > F.lit(float(max_age_s)), F.lit(False))))
    return hold_states(evaluated, "collector_id", hold_minutes).select("collector_id", "tick", "state")


def as_instances(states: DataFrame, alert: str, key: str) -> DataFrame:
    """Per-tick states in the common shape (alert, instance, tick, state)."""
    return states.select(F.lit(alert).alias("alert"), F.col(key).alias("instance"), "tick", "state")


def alert_transitions(states: DataFrame, initial: str = "Normal") -> DataFrame:
    """Ticks where an instance's state differs from its previous one (initially ``initial``)."""
    w = Window.partitionBy("alert", "instance").orderBy("tick")
    prev = F.coalesce(F.lag("state").over(w), F.lit(initial))
    return (states.withColumn("from_state", prev).where(F.col("state") != F.col("from_state"))
            .select("alert", "instance", F.col("tick").alias("time"), "from_state",
                    F.col("state").alias("to_state")))


def alert_digest(states: DataFrame) -> DataFrame:
    """At the last tick: firing (Alerting) and resolved (Normal after Alerting) instances per alert."""
    per = states.groupBy("alert", "instance").agg(
        F.max_by("state", "tick").alias("_now"), F.max(F.col("state") == "Alerting").alias("_ever"))
    status = (F.when(F.col("_now") == "Alerting", F.lit("firing"))
              .when((F.col("_now") == "Normal") & F.col("_ever"), F.lit("resolved")))
    grouped = (per.withColumn("status", status).where(F.col("status").isNotNull())
               .groupBy("alert", "status").agg(F.sort_array(F.collect_list("instance")).alias("instances")))
    return grouped.withColumn("instance_count", F.size("instances").cast("int"))

