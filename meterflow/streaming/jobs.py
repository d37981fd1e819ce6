"""Continuous jobs: frame ingest, hourly rollups, disconnect window counts and alert states.

Sources are file streams with explicit schemas. Sinks are idempotent per
micro-batch (``foreachBatch`` writing partitions keyed by batch id, replayed
batches overwrite themselves) or exactly-once file sinks, so a query restarted
from its checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from meterflow.functions.timefns import HOUR_US, bucket_start, floor_micros, utc_date
from meterflow.operators import frames as FR
from meterflow.operators.alerts import GATEWAY_ALERT, HEARTBEAT_ALERT
from meterflow.operators.rollups import ROLLUPS, hourly_rollup
from meterflow.sources import facts
from meterflow.sources.partitions import digest
from meterflow.sources.tables import staged
from meterflow.streaming import alerts as SA


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with an explicit schema (``path`` may be a glob of landing folders)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_frame_ingest(frames: DataFrame, wiring: DataFrame, register_map: DataFrame, sink_dir: str,
                       checkpoint_dir: str, available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Decode, validate and store every micro-batch of frames into the fact tables and quarantine.

    Each batch is joined to the static wiring; the decoded batch is staged once
    (so the outputs do not decode it again) and stored as a delivery, which adds nothing
    if the stream repeats it, with its checkpoint or without.
    A bad frame is quarantined with its reason and never fails the batch.
    """
    specs = FR.register_fields(register_map)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = FR.decode_wide(FR.resolve(FR.distinct_frames(batch), wiring), specs)
        with staged(decoded, "decoded-frames") as rows:
            facts.store_frames(rows, sink_dir)

    writer = frames.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def _store_batch(rows: DataFrame, path: str, batch: int | str, by: str = "date") -> None:
    """Write rows under their date and the name of the batch; a repeated batch replaces only itself.

    Rows of one date are brought together first, so that files follow the amount of rows, not the number of tasks.
    """
    (rows.withColumn("batch", F.lit(batch)).hint("rebalance", F.col(by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by, "batch").parquet(path))


def start_rollup(raw: DataFrame, name: str, store_dir: str, checkpoint_dir: str, available_now: bool = False,
                 interval: str = "1 minute") -> StreamingQuery:
    """Maintain one hourly rollup from a stream of raw rows, late rows included.

    Each micro-batch stores its raw rows by hour, then recomputes the hours it touched from
    what is stored for them. No other hour is listed or read, so the work of a batch does not
    grow with the age of the store. The figures are aggregated from the stored hours directly;
    only aggregates are joined, so a large backlog is not sorted. The stream holds no state;
    raw hours that no late row can reach any more may be expired by the storage's own rules.

    Batches are named by their rows, so a stream that begins again without its checkpoint
    replaces nothing. :func:`read_rollup` returns the newest figures of each hour and meter.
    """
    raw_path = os.path.join(store_dir, "raw", name)
    rollup_path = os.path.join(store_dir, name)

    def write_batch(batch: DataFrame, _: int) -> None:
        hours = [r[0] for r in batch.select((floor_micros("time", HOUR_US) / HOUR_US).cast("long")).distinct().collect()]  # hours, not rows
        if not hours:
            return
        delivery = digest(batch)
        hour = (floor_micros("time", HOUR_US) / HOUR_US).cast("long")
        _store_batch(batch.withColumn("hour", hour), raw_path, delivery, "hour")
        bucket = bucket_start("time", "1 hour").alias("bucket")
        schema = StructType([*batch.schema.fields, StructField("batch", StringType())])
        stored = batch.sparkSession.read.schema(schema).option("basePath", raw_path).parquet(
            *[os.path.join(raw_path, f"hour={'__HIVE_DEFAULT_PARTITION__' if h is None else h}") for h in hours])
        # Stored rows only become more, so the figures made from most rows are the newest.
        rows = stored.groupBy(bucket, "meter_id").agg(F.count("*").alias("n_rows"), F.max(F.col("batch") == delivery).alias("touched"))
        figures = hourly_rollup(stored.select(*batch.columns), name).join(rows.where("touched").drop("touched"), ["bucket", "meter_id"])
        _store_batch(figures.withColumn("date", utc_date("bucket")), rollup_path, delivery)

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_rollup(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """A streamed rollup as a table: the newest figures of each hour and meter."""
    stored = spark.read.parquet(os.path.join(store_dir, name))
    values = [c for c, _ in ROLLUPS[name]]
    newest = F.max_by(F.struct(*values), "n_rows").alias("newest")
    return stored.groupBy("bucket", "meter_id").agg(newest).select("bucket", "meter_id", "newest.*")


def start_arrival_counts(frames: DataFrame, store_dir: str, checkpoint_dir: str, width: str = "1 minute",
                         available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Count landed frames by arrival (``batch``) and frame time, however late, for the lateness report."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(bucket_start("received_at", width).alias("batch_start"), "time").agg(F.count("*").alias("frames"))
        _store_batch(counts.withColumn("date", utc_date("batch_start")), store_dir, batch_id)

    writer = frames.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_arrival_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored arrival counts: batch, time, frames."""
    return spark.read.parquet(store_dir).select(F.col("batch_start").alias("batch"), "time", "frames")


def disconnect_counts(status: DataFrame, clock: DataFrame, lateness: str,
                      window_minutes: int = 5) -> DataFrame:
    """Attempts and failures per gateway in (end - 5 min, end] windows sliding by one minute.

    The one-microsecond shift turns Spark's [start, end) windows into (start, end].
    Windows are final once the watermark passes them; clock rows keep the
    watermark moving when status rows pause.
    """
    rows = status.select("time", "gateway_name", "is_connected").unionByName(
        clock.select("time", F.lit(None).cast("string").alias("gateway_name"),
                     F.lit(None).cast("boolean").alias("is_connected")))
    shifted = rows.withColumn("_t", F.col("time") - F.expr("INTERVAL 1 MICROSECOND")).withWatermark("_t", lateness)
    # The filter names the event-time column so the optimizer keeps it above the
    # watermark: clock rows must reach the watermark before they are dropped.
    data_only = F.col("gateway_name").isNotNull() | F.col("_t").isNull()
    return (shifted.where(data_only)
            .groupBy(F.window("_t", f"{window_minutes} minutes", "1 minute").alias("w"), "gateway_name")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("is_connected")).alias("disconnected_count"))
            .select(F.col("w.end").alias("window_end"), "gateway_name", "attempts", "disconnected_count"))


def start_file_sink(df: DataFrame, path: str, checkpoint_dir: str, available_now: bool = False,
                    interval: str = "1 minute") -> StreamingQuery:
    """Append a stream to a Parquet folder with an exactly-once commit log."""
    writer = (df.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def heartbeat_alert_stream(rounds: DataFrame, clock: DataFrame, start, end=None, *, lateness: str) -> DataFrame:
    """Silence alert states per (collector, tick) from streams of rounds and clock rows."""
    states = SA.alert_stream(SA.heartbeat_events(rounds), clock, SA.heartbeat_states(start, end), SA.HEARTBEAT_STATE,
                             lateness)
    return states.withColumnRenamed("instance", "collector_id")


def gateway_alert_stream(status: DataFrame, clock: DataFrame, start, end=None, *, lateness: str) -> DataFrame:
    """Disconnection alert states per (gateway, tick) from streams of status and clock rows."""
    states = SA.alert_stream(SA.status_events(status), clock, SA.gateway_states(start, end), SA.GATEWAY_STATE,
                             lateness)
    return states.withColumnRenamed("instance", "gateway_name")


def start_live_alerts(rounds: DataFrame, status: DataFrame, store_dir: str, checkpoint_dir: str, start, lateness: str,
                      clocks: tuple[DataFrame, DataFrame] | None = None, available_now: bool = False,
                      interval: str = "10 seconds") -> list[StreamingQuery]:
    """Watch collectors and gateways without end: each change of an alert is written once, also across restarts.

    Ticks begin at ``start`` and are judged ``lateness`` after they pass, whether or not rows
    arrive. ``clocks`` replaces the clock of each alert, for replays. :func:`read_notifications`
    returns what was written.
    """
    spark = rounds.sparkSession
    beats, attempts = clocks or (SA.live_clock(spark), SA.live_clock(spark))
    changes = {
        HEARTBEAT_ALERT: SA.alert_changes(heartbeat_alert_stream(rounds, beats, start, lateness=lateness), HEARTBEAT_ALERT, "collector_id"),
        GATEWAY_ALERT: SA.alert_changes(gateway_alert_stream(status, attempts, start, lateness=lateness), GATEWAY_ALERT, "gateway_name")}
    return [start_file_sink(rows, os.path.join(store_dir, alert), os.path.join(checkpoint_dir, alert), available_now, interval)
            for alert, rows in changes.items()]


CHANGES = "tick timestamp, alert string, instance string, fired boolean"


def read_notifications(spark: SparkSession, store_dir: str) -> DataFrame:
    """Who started and who stopped alerting, one row per tick and alert."""
    parts = [spark.read.schema(CHANGES).parquet(os.path.join(store_dir, alert)) for alert in (HEARTBEAT_ALERT, GATEWAY_ALERT)]
    return SA.notifications(parts[0].union(parts[1]))


CLOCK_SCHEMA = "time timestamp"

