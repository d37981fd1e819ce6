"""Maintenance jobs: registry upkeep, data-quality checks, retention, backfill and transfer."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.timefns import DAY_US, parse_instant, utc_date
from meterflow.operators import history as HI
from meterflow.operators import registry as RG
from meterflow.operators.balance import daily_counter_use
from meterflow.operators.rollups import ROLLUP_SOURCE, hourly_rollup
from meterflow.plans.rollups import write_rollup
from meterflow.plans.sqltext import trim, utc
from meterflow.schemas import HISTORY_TABLES, TABLES
from meterflow.session import fresh_dir, run_concurrently
from meterflow.sources import copytext as CT
from meterflow.sources.facts import load_history
from meterflow.sources.partitions import (ENTRY, digest, files_by_date, is_store, live_partitions, merge_dates, read_stored, record,
                                          renew_list, withdraw, write_partitions)
from meterflow.sources.tables import Tables, write_table

REGISTRY_AS_OF = "2025-03-10T00:00:00Z"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_meters(spark: SparkSession, tables_dir: str, as_of: str = REGISTRY_AS_OF,
                    sink_dir: str | None = None) -> DataFrame:
    """Insert wired meters the registry lacks and store the merged registry as a new version."""
    t = Tables(spark, tables_dir)
    merged = RG.register_meters(t.meter_registry, t.gateway_wiring, as_of)
    return write_table(merged, sink_dir or fresh_dir(spark, "meter_registry"))


REGISTER_METERS_SQL = f"""
WITH wired AS (SELECT w.gateway, w.meter_type, m.slave_id, m.meter_id, m.description
               FROM gateway_wiring w, unnest(w.meters) u(m)),
 firstw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY gateway, slave_id) AS rn
                           FROM wired) WHERE rn = 1)
SELECT meter_id, meter_type, building, gateway, zone, is_main, description, tags, {utc('created_at')} AS created_at
FROM meter_registry
UNION ALL
SELECT f.meter_id, f.meter_type, NULL, f.gateway, 'unassigned', false, f.description, '{{}}',
       TIMESTAMP '2025-03-10 00:00:00'
FROM firstw f WHERE f.meter_id NOT IN (SELECT meter_id FROM meter_registry)
"""

# NOT NULL columns of the registry (the history tables are NOT NULL throughout).
REGISTRY_NOT_NULL = ("meter_id", "meter_type", "gateway", "zone", "is_main", "description")


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking NOT NULL rules per table and column, and duplicate registry ids."""
    t = Tables(spark, tables_dir)
    specs = {"meter_registry": (t.meter_registry, REGISTRY_NOT_NULL)}
    for name in HISTORY_TABLES:
        specs[name] = (t[name], [f.name for f in TABLES[name].fields])
    return RG.not_null_violations(specs).unionByName(RG.unique_violations(t.meter_registry, "meter_registry", "meter_id"))


def _not_null_sql() -> str:
    parts = [f"SELECT 'meter_registry' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM meter_registry" for c in REGISTRY_NOT_NULL]
    for name in HISTORY_TABLES:
        parts += [f"SELECT '{name}', 'not_null', '{f.name}', count(*) FILTER (WHERE {f.name} IS NULL) FROM {name}"
                  for f in TABLES[name].fields]
    parts.append("SELECT 'meter_registry', 'unique', 'meter_id', count(*) - count(DISTINCT meter_id) FROM meter_registry")
    return "\nUNION ALL ".join(parts)


CHECK_CONSTRAINTS_SQL = _not_null_sql()


def orphan_readings(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Readings whose meter is not registered, per table and meter id.

    Known readings and orphans of every table are written to separate outputs
    under the sink folder; the summary is computed from the written orphans.
    """
    t = Tables(spark, tables_dir)
    sink = sink_dir or fresh_dir(spark, "orphans")

    def split(name: str) -> DataFrame:
        known, orphans = RG.split_orphans(t[name], t.meter_registry)
        known.write.mode("overwrite").parquet(os.path.join(sink, "known", name))
        return RG.orphan_summary(write_table(orphans, os.path.join(sink, "orphans", name)), name)

    return _union(run_concurrently([lambda n=name: split(n) for name in HISTORY_TABLES]))


ORPHAN_READINGS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, meter_id, count(*) AS rows, {utc('min(time)')} AS first_time, "
    f"{utc('max(time)')} AS last_time FROM {name} WHERE meter_id NOT IN (SELECT meter_id FROM meter_registry) "
    f"GROUP BY meter_id" for name in HISTORY_TABLES)


def dedupe_readings(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Write each history table with one row per (meter_id, time) and report what was removed."""
    t = Tables(spark, tables_dir)
    sink = sink_dir or fresh_dir(spark, "dedupe")

    def dedupe(name: str) -> DataFrame:
        # The counts are stored beside the readings, so that one aggregation serves both.
        return RG.dedupe_stats(HI.store_partitioned(RG.deduplicated(t[name]), os.path.join(sink, name)), name)

    return _union(run_concurrently([lambda n=name: dedupe(n) for name in HISTORY_TABLES]))


DEDUPE_READINGS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT meter_id, time FROM {name})) AS rows_out, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS exact_repeats, "
    f"(SELECT count(*) FROM (SELECT meter_id, time FROM (SELECT DISTINCT * FROM {name}) GROUP BY 1, 2 "
    f"HAVING count(*) > 1)) AS conflicts" for name in HISTORY_TABLES)


def registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry counts by meter type and zone, per type and in total."""
    return RG.registry_audit(Tables(spark, tables_dir).meter_registry)


REGISTRY_AUDIT_SQL = f"""
SELECT meter_type, {trim('zone')} AS zone, count(*) AS meters, count(*) FILTER (WHERE is_main) AS main_feeds,
       count(building) AS with_building
FROM meter_registry GROUP BY GROUPING SETS ((meter_type, {trim('zone')}), (meter_type), ())
"""

COVERAGE_TABLES = {name: "time" for name in HISTORY_TABLES} | {
    "gateway_status": "time", "register_frames": "time", "poll_rounds": "started_at"}


def table_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest time and row count of every time-series table."""
    t = Tables(spark, tables_dir)
    return RG.table_coverage({name: (t[name], col) for name, col in COVERAGE_TABLES.items()})


TABLE_COVERAGE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, {utc(f'min({col})')} AS min_time, {utc(f'max({col})')} AS max_time, "
    f"count(*) AS rows FROM {name}" for name, col in COVERAGE_TABLES.items())


def stored_history(spark: SparkSession, tables_dir: str) -> str:
    """The store to maintain: ``tables_dir`` if it is one, otherwise a new store with its history."""
    if is_store(spark, tables_dir):
        return tables_dir
    store, t = fresh_dir(spark, "store"), Tables(spark, tables_dir)
    run_concurrently([lambda n=name: load_history(t[n], store, n) for name in HISTORY_TABLES])
    return store


def apply_retention(spark: SparkSession, tables_dir: str, as_of: str = REGISTRY_AS_OF, days: int = 180) -> DataFrame:
    """Expire whole UTC days older than the retention window from the five raw history tables of a store.

    Expired dates leave the list of live partitions, so no reader sees them any more. No
    history is copied and no file removed; storage rules may delete the files later.
    Rollups, the registry and monitoring tables are not touched. Returns one row of
    counts per table, measured before the step.
    """
    store = stored_history(spark, tables_dir)
    keep_from = HI.retention_cutoff(as_of, days)
    live = live_partitions(spark, store).where(F.col("table").isin(*HISTORY_TABLES)).collect()  # folder names, not rows
    expired = [p for p in live if p["date"] and p["date"] < keep_from]

    def counts(name: str) -> tuple:
        own = [p for p in live if p["table"] == name]
        dropped = sum(p["rows"] for p in own if p in expired)
        kept = [p["date"] for p in own if p not in expired and p["date"]]
        # Only the oldest date can hold the oldest row.
        oldest = read_stored(spark, store, name, TABLES[name], (min(kept),) * 2).agg(F.min("time")).first()[0] if kept else None
        rows = sum(p["rows"] for p in own)
        return name, rows, dropped, rows - dropped, oldest

    found = run_concurrently([lambda n=name: counts(n) for name in HISTORY_TABLES])
    if expired:
        withdraw(store, spark.createDataFrame(expired, ENTRY))
    schema = "table_name string, rows_before bigint, rows_dropped bigint, rows_kept bigint, oldest_kept timestamp"
    return spark.createDataFrame(found, schema)


COUNTERS = {"electricity": ("energy_counters", "total_kwh"), "water": ("water_counters", "total_m3")}
DAILY_USE = "time timestamp, utility string, meter_id string, consumed double, last struct<time:timestamp,value:double>"


def archive_daily_use(spark: SparkSession, tables_dir: str, as_of: str = REGISTRY_AS_OF, days: int = 180) -> DataFrame:
    """Store every meter's daily use for good and expire the raw counter readings of those dates.

    Each archived day keeps its last reading, from which the use of the next day is counted.
    The archive and the end of the raw dates take effect together, so an interrupted run
    loses nothing and a later one changes no archived figure; readings that arrive after
    their date was archived are ignored. Returns the use of archived and of remaining days.
    """
    store = stored_history(spark, tables_dir)
    keep_from = HI.retention_cutoff(as_of, days)
    archive = read_stored(spark, store, "daily_use", DAILY_USE, settle=False)
    until = archive.agg(F.max(utc_date("time"))).first()[0] or dt.date(1000, 1, 1)
    parts = []
    for utility, (table, value) in COUNTERS.items():
        before = archive.where(F.col("utility") == utility).groupBy("meter_id").agg(F.max("last").alias("last"))
        readings = Tables(spark, store)[table].where(utc_date("time") > F.lit(until))
        known = readings.unionByName(before.select("last.time", "meter_id", F.col("last.value").alias(value)))
        parts.append(daily_counter_use(known, value, last=True).where(F.col("day") > F.lit(until)).select(
            F.timestamp_micros(F.unix_date("day") * F.lit(DAY_US)).alias("time"), F.lit(utility).alias("utility"), "meter_id", F.col("used").alias("consumed"), "last"))
    use = write_table(_union(parts), fresh_dir(spark, "daily-use"))
    past = utc_date("time") < F.lit(keep_from)
    new = use.where(past)
    raw = live_partitions(spark, store).where(F.col("table").isin(*[t for t, _ in COUNTERS.values()]) & (F.col("date") < F.lit(keep_from)))
    if not new.isEmpty() or not raw.isEmpty():
        entries = write_partitions(new, store, "daily_use", digest(new), False)
        record(store, entries.unionByName(raw.withColumn("live", F.lit(False))))
    return archive.union(use).select(utc_date("time").alias("day"), "utility", "meter_id", "consumed", past.alias("expired"))


def daily_use_sql(as_of: str, days: int) -> str:
    day = "CAST(make_timestamp(epoch_us(time) - epoch_us(time) % 86400000000) AS DATE)"
    steps = " UNION ALL ".join(
        f"SELECT {day} AS day, '{utility}' AS utility, meter_id, coalesce(greatest({value} - lag({value}) OVER w, 0), 0) AS rise "
        f"FROM (SELECT DISTINCT time, meter_id, {value} FROM {table} WHERE isfinite({value})) WINDOW w AS (PARTITION BY meter_id ORDER BY time, {value})"
        for utility, (table, value) in COUNTERS.items())
    return (f"SELECT day, utility, meter_id, sum(rise) AS consumed, day < DATE '{HI.retention_cutoff(as_of, days)}' AS expired "
            f"FROM ({steps}) GROUP BY 1, 2, 3")


# Tables that move between sites, with the rollup made from each.
MOVED_TABLES = {source: rollup for rollup, (source, _) in ROLLUP_SOURCE.items()} | {"gateway_status": None, "poll_rounds": None}


def _site_rows(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of a site's store, with its time in ``time`` as well."""
    fields = [*TABLES[name].fields, *[T.StructField("time", T.TimestampType())] * ("time" not in TABLES[name].names)]
    return read_stored(spark, store, name, T.StructType(fields), settle=name in HISTORY_TABLES)


def migrate_site(spark: SparkSession, old_store: str, new_store: str, registry: DataFrame) -> DataFrame:
    """Move an old site's history into the store of a site that already collects, and bring its hourly rollups up to date.

    Of each table only rows before the earliest one of the new site move, so nothing is
    doubled and a second run moves nothing; into an empty table nothing moves. Readings of meters that
    ``registry`` lacks go to a table of rejected rows instead. All tables of the new site change at once.
    Rollups are stored under ``rollups``. Returns one row of counts and times per table.
    """
    def select(name: str) -> tuple[DataFrame, DataFrame, dt.datetime | None]:
        old, cutoff = _site_rows(spark, old_store, name), HI.earliest_time(_site_rows(spark, new_store, name))
        rows = old.where(F.col("time") < F.lit(cutoff)) if cutoff else old.limit(0)
        if name not in HISTORY_TABLES:
            return rows, rows.limit(0), cutoff
        known, rejected = RG.split_orphans(rows, registry)
        columns = [*TABLES[name].names, F.lit(None).cast("timestamp").alias("received_at")]
        return known.select(*columns), rejected.select(*columns), cutoff

    def move(name: str) -> tuple[DataFrame, tuple]:
        known, rejected, cutoff = select(name)
        moved = write_partitions(known, new_store, name, f"moved-{digest(known)}", False)
        left = write_partitions(rejected, new_store, f"{name}_rejected", f"rejected-{digest(rejected)}", False)
        counts = [part.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0] for part in (moved, left)]
        return moved.union(left), (name, cutoff, *counts)

    def after(name: str, cutoff: dt.datetime | None, moved: int, rejected: int) -> tuple:
        rows, rollup = _site_rows(spark, new_store, name), MOVED_TABLES[name]
        total = rows.agg(F.count("*"), F.min("time"), F.max("time")).first()
        hours = write_rollup(hourly_rollup(rows, rollup), os.path.join(new_store, "rollups", rollup)).count() if rollup else None
        return name, cutoff, moved, rejected, *total, hours

    found = run_concurrently([lambda n=name: move(n) for name in MOVED_TABLES])
    record(new_store, _union([entries for entries, _ in found]))
    schema = ("table_name string, cutoff timestamp, rows_moved bigint, rows_rejected bigint, rows_after bigint, min_time timestamp, "
              "max_time timestamp, rollup_rows bigint")
    return spark.createDataFrame(run_concurrently([lambda c=counts: after(*c) for _, counts in found]), schema)


def compact_readings(spark: SparkSession, store_dir: str, as_of: str = "2025-03-09T22:00:00Z") -> DataFrame:
    """Merge the files of every closed UTC date of a store's history tables; open dates stay as they are.

    A date is closed when it ends at or before ``as_of``. Returns its rows and how many
    files held them before and after.
    """
    today = parse_instant(as_of).date()

    def merge(name: str) -> list[tuple]:
        before = files_by_date(spark, store_dir, name)
        merge_dates(spark, store_dir, name, TABLES[name], today)
        after = files_by_date(spark, store_dir, name)
        live = live_partitions(spark, store_dir).where((F.col("table") == name) & F.col("date").isNotNull())
        rows = live.groupBy("date").agg(F.sum("rows").alias("rows")).collect()
        return [(name, r["date"], r["date"] < today, r["rows"], before[r["date"]], after[r["date"]]) for r in rows]

    found = run_concurrently([lambda n=name: merge(n) for name in HISTORY_TABLES])
    renew_list(spark, store_dir)
    schema = "table_name string, day date, closed boolean, rows bigint, files_before bigint, files_after bigint"
    return spark.createDataFrame([row for part in found for row in part], schema)


def _retention_sql(as_of: str, days: int) -> str:
    keep = HI.retention_cutoff(as_of, days).isoformat()
    day = "CAST(make_timestamp(epoch_us(time) - epoch_us(time) % 86400000000) AS DATE)"
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows_before, "
        f"count(*) FILTER (WHERE {day} < DATE '{keep}') AS rows_dropped, "
        f"count(*) FILTER (WHERE {day} >= DATE '{keep}') AS rows_kept, "
        f"make_timestamp(epoch_us(min(time) FILTER (WHERE {day} >= DATE '{keep}'))) AS oldest_kept "
        f"FROM {name}" for name in HISTORY_TABLES)


APPLY_RETENTION_SQL = _retention_sql(REGISTRY_AS_OF, 180)


def bulk_text_transfer(spark: SparkSession, tables_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Export the registry and the five history tables as copy text, import them back with
    explicit schemas, check the row counts, and return the registry as read back."""
    t = Tables(spark, tables_dir)
    sink = sink_dir or fresh_dir(spark, "copy-text")
    names = ("meter_registry",) + HISTORY_TABLES
    run_concurrently([lambda n=name: CT.write_copy_text(t[n], os.path.join(sink, n)) for name in names])
    back = {name: CT.read_copy_text(spark, os.path.join(sink, name), TABLES[name]) for name in names}
    tagged = None
    for name, df in back.items():
        part = (t[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("before"), F.lit(0).alias("after"))
                .unionByName(df.select(F.lit(name).alias("table_name"), F.lit(0).alias("before"),
                                       F.lit(1).alias("after"))))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("table_name").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    mismatched = counts.where(F.col("before") != F.col("after")).collect()
    if mismatched:
        raise RuntimeError(f"row counts changed in transfer: {mismatched}")
    return back["meter_registry"]


BULK_TEXT_TRANSFER_SQL = f"""
SELECT meter_id, meter_type, building, gateway, zone, is_main, description, tags, {utc('created_at')} AS created_at
FROM meter_registry
"""


def backfill_cutoffs(spark: SparkSession, sources: dict[str, DataFrame], target_paths: dict[str, str],
                     cutoffs: dict[str, str]) -> DataFrame:
    """Copy rows before each table's cutoff from old tables into new ones, twice.

    Per table: rows copied by the first run, target rows after it, and rows
    copied by an immediate rerun (0, because keys already present are skipped).
    """
    def backfill(name: str):
        source, path = sources[name], target_paths[name]
        first = HI.append_rows(spark, HI.backfill_missing(source, spark.read.parquet(path), cutoffs[name]), path)
        after = spark.read.parquet(path).count()
        again = HI.append_rows(spark, HI.backfill_missing(source, spark.read.parquet(path), cutoffs[name]), path)
        return name, first, after, again

    rows = run_concurrently([lambda n=name: backfill(n) for name in sources])
    return spark.createDataFrame(rows, "table_name string, rows_copied bigint, rows_after bigint, "
                                       "rows_copied_again bigint")


def backfill_history(spark: SparkSession, source: DataFrame, target_path: str) -> tuple[DataFrame, object]:
    """Copy source rows older than the target's earliest time into the target (append).

    Returns the target after the copy and its new earliest time.
    """
    target = spark.read.parquet(target_path)
    HI.append_rows(spark, HI.backfill_before_earliest(source, target), target_path)
    after = spark.read.parquet(target_path)
    return after, HI.earliest_time(after)
