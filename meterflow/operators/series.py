"""Dashboard series: raw scans, per-meter latest values, legends, bands and pick lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import trimmed
from meterflow.functions.timefns import bucket_start, seconds_between, ts_lit, utc_date
from meterflow.operators.sequences import with_previous
from meterflow.session import fresh_dir
from meterflow.sources.tables import write_table

GAUGE_FIELDS = ("power_kw", "voltage", "current_a", "power_factor")


def in_range(df: DataFrame, start, end, col: str = "time") -> DataFrame:
    """Rows with start <= time <= end (both ends inclusive); pushed to the scan."""
    return df.where((F.col(col) >= ts_lit(start)) & (F.col(col) <= ts_lit(end)))


def range_scan(series: dict[str, tuple[DataFrame, str]], start, end) -> DataFrame:
    """Long table (series, time, meter_id, value) of several raw series in a closed range."""
    parts = [in_range(df, start, end).select(F.lit(name).alias("series"), "time", "meter_id",
                                             F.col(col).cast("double").alias("value"))
             for name, (df, col) in series.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def meter_detail(df: DataFrame, pattern: str = "", fields: Sequence[str] | None = None,
                 start=None, end=None) -> DataFrame:
    """Chosen fields of meters whose id contains ``pattern`` (case-sensitive), in a closed range.

    Default fields: every column but time and meter_id, in schema order.
    """
    if fields is None:
        fields = [c for c in df.columns if c not in ("time", "meter_id")]
    rows = df.where(F.col("meter_id").contains(pattern)) if pattern else df
    if start is not None:
        rows = in_range(rows, start, end)
    return rows.select("time", "meter_id", *fields)


def power_factor_series(gauges: DataFrame, pattern: str = "", start=None, end=None) -> DataFrame:
    """Signed and absolute power factor beside power."""
    rows = meter_detail(gauges, pattern, ["power_kw", "power_factor"], start, end)
    return rows.withColumn("abs_power_factor", F.abs("power_factor"))


def last_non_null(gauges: DataFrame, fields: Sequence[str] = GAUGE_FIELDS) -> DataFrame:
    """Per meter, each field's value at its newest time where it is neither null nor NaN
    (ties: greatest value). Fields are chosen independently."""
    def newest(c: str) -> Column:
        usable = F.col(c).isNotNull() & ~F.isnan(c)
        return F.max(F.when(usable, F.struct(F.col("time").alias("t"), F.col(c).alias("v"))))["v"].alias(c)
    return gauges.groupBy("meter_id").agg(*[newest(c) for c in fields])


def series_summary(gauges: DataFrame, value: str = "power_kw") -> DataFrame:
    """Legend statistics per meter over distinct rows: min, max, mean, sum, last and count."""
    rows = gauges.dropDuplicates()
    return rows.groupBy("meter_id").agg(
        F.min(value).alias("min_kw"), F.max(value).alias("max_kw"), F.avg(value).alias("mean_kw"),
        F.sum(value).alias("sum_kw"),
        F.max(F.struct(F.col("time").alias("t"), F.col(value).alias("v")))["v"].alias("last_kw"),
        F.count(F.lit(1)).alias("points"))


def split_series(long: DataFrame, key: str, value: str, keys: Sequence[str], width: str = "1 minute",
                 agg: str = "avg") -> DataFrame:
    """One column per key value (explicit list), one row per time bucket.

    Values within a bucket are combined with ``agg`` (avg, max, sum, ...).
    """
    fn = getattr(F, agg)
    return (long.groupBy(bucket_start("time", width).alias("time"))
            .pivot(key, list(keys)).agg(fn(value)))


def ordered_series(gauges: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows numbered 1.. in ``order``, repeats on consecutive numbers.

    Copies of a row are first counted map-side (one row with a count), so a row repeated
    millions of times never crowds one task. Spark then cuts the different rows into ranges
    of about equal size. They are stored with the number of their range, because the
    bounds are sampled; each range is numbered by itself, from the total of the ranges before.
    """
    cols = list(gauges.columns)
    rows = gauges.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    rows = write_table(ranged, fresh_dir(gauges.sparkSession, "ordered-series"))
    within = F.sum("_copies").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))  # one row per range
    totals = rows.groupBy("_range").agg(F.sum("_copies").alias("_n")).select("_range", F.coalesce(earlier, F.lit(0)).alias("_off"))
    first = (F.col("_off") + F.coalesce(F.col("_before"), F.lit(0)) + F.lit(1)).cast("long")
    numbered = rows.withColumn("_before", within).join(totals, "_range").withColumn(
        "seq", F.explode(F.sequence(first, first + F.col("_copies") - F.lit(1))))
    return numbered.select("seq", *cols).orderBy("seq")


def threshold_bands(df: DataFrame, value: str, steps: Sequence[tuple[float, str]]) -> DataFrame:
    """Band = label of the highest step at or below the value; NaN and null get no band.

    ``steps`` are (lower bound, label) in ascending order; the first bound may be -inf.
    """
    v = F.col(value)
    band = F.lit(None).cast("string")
    for bound, label in steps:
        band = F.when(v >= F.lit(bound), F.lit(label)).otherwise(band)
    return df.withColumn("band", F.when(F.isnan(v), F.lit(None).cast("string")).otherwise(band))


def latest_reading(gauges: DataFrame, fields: Sequence[str] = GAUGE_FIELDS) -> DataFrame:
    """The newest row of every meter; among rows at that time, greatest fields in order (NaN greatest)."""
    newest = F.max(F.struct(F.col("time"), *[F.col(c) for c in fields])).alias("_r")
    return gauges.groupBy("meter_id").agg(newest).select("meter_id", "_r.time", *[f"_r.{c}" for c in fields])


def water_snapshot(flows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Exactly one row: the latest flow of each chosen meter (null when it has no rows)."""
    rows = flows.where(F.col("meter_id").isin(list(ids)))
    latest = rows.groupBy("meter_id").agg(
        F.max(F.struct(F.col("time").alias("t"), F.col("flow_rate_m3h").alias("v")))["v"].alias("flow"))
    return latest.agg(*[F.max(F.when(F.col("meter_id") == i, F.col("flow"))).alias(f"meter_{k}_m3h")
                        for k, i in enumerate(ids, start=1)])


def stale_meters(registry: DataFrame, gauges_by_type: dict[str, DataFrame], as_of, threshold_s: float) -> DataFrame:
    """Registered meters whose newest gauge reading (<= as_of) is older than the threshold, or missing."""
    now = ts_lit(as_of)
    newest = None
    for meter_type, df in gauges_by_type.items():
        part = (df.where(F.col("time") <= now).groupBy("meter_id").agg(F.max("time").alias("last_time"))
                .withColumn("meter_type", F.lit(meter_type)))
        newest = part if newest is None else newest.unionByName(part)
    joined = registry.select("meter_id", "meter_type").join(newest, ["meter_id", "meter_type"], "left")
    age = seconds_between(now, F.col("last_time"))
    return (joined.withColumn("age_seconds", age)
            .where(F.col("last_time").isNull() | (F.col("age_seconds") > F.lit(float(threshold_s))))
            .select("meter_id", "meter_type", "last_time", "age_seconds"))


def enrich_readings(gauges: DataFrame, registry: DataFrame, zones: Sequence[str] | None = None,
                    meter_type: str | None = None) -> DataFrame:
    """Gauge rows joined to meter attributes (exact id; unregistered rows dropped)."""
    meters = registry.select("meter_id", "meter_type", "gateway", trimmed("zone").alias("zone"), "is_main",
                             "description")
    if zones is not None:
        meters = meters.where(F.col("zone").isin([z.strip() for z in zones]))
    if meter_type is not None:
        meters = meters.where(F.col("meter_type") == meter_type)
    return gauges.join(meters, "meter_id", "inner").select(*gauges.columns, "meter_type", "gateway", "zone",
                                                           "is_main", "description")


def submeters_only(gauges: DataFrame, registry: DataFrame, patterns: Sequence[str] = ("ATS", "IN")) -> DataFrame:
    """Per meter id in the gauges: row count and whether each main-feed rule keeps it."""
    counts = gauges.groupBy("meter_id").agg(F.count(F.lit(1)).alias("rows"))
    flags = registry.select("meter_id", (~F.col("is_main")).alias("_sub"))
    by_pattern = F.lit(True)
    for p in patterns:
        by_pattern = by_pattern & ~F.col("meter_id").contains(p)
    return (counts.join(flags, "meter_id", "left")
            .select("meter_id", "rows", F.coalesce("_sub", F.lit(False)).alias("kept_by_flag"),
                    by_pattern.alias("kept_by_pattern")))


def meter_list(registry: DataFrame, meter_type: str = "electricity", n: int = 50) -> DataFrame:
    """The n meters of a type with the smallest ids: a bounded pick list (top-k is the feature)."""
    return (registry.where(F.col("meter_type") == meter_type).select("meter_id", "description")
            .orderBy("meter_id").limit(n))


def distinct_values(lists: dict[str, Column | DataFrame]) -> DataFrame:
    """Sorted, numbered value lists: (list_name, value, position)."""
    parts = None
    for name, df in lists.items():
        part = df.select(F.lit(name).alias("list_name"), F.col("value")).distinct()
        parts = part if parts is None else parts.unionByName(part)
    w = Window.partitionBy("list_name").orderBy("value")
    return parts.withColumn("position", F.row_number().over(w).cast("int"))


def power_quantiles_daily(gauges: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily row count, exact max and approximate median and 95th percentile per meter.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges them
    map-side, so a hot meter never holds all its values in one task.
    """
    rows = gauges.where(~F.isnan("power_kw") & F.col("power_kw").isNotNull())
    q = F.percentile_approx("power_kw", [0.5, 0.95], accuracy)
    return (rows.groupBy(utc_date("time").alias("day"), "meter_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("power_kw").alias("max_kw"), q.alias("_q"))
            .select("day", "meter_id", "rows", "max_kw", F.col("_q")[0].alias("p50_kw"),
                    F.col("_q")[1].alias("p95_kw")))


def reading_gaps(gauges: DataFrame, threshold_s: float, key: str = "meter_id") -> DataFrame:
    """Consecutive distinct reading times of a series more than ``threshold_s`` apart."""
    times = gauges.select(key, "time").distinct()
    prev = with_previous(times, [key], "time", [])
    gap = seconds_between(F.col("time"), F.col("prev_time"))
    return (prev.where(F.col("prev_time").isNotNull() & (gap > F.lit(float(threshold_s))))
            .select(key, F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
                    gap.alias("gap_seconds")))


def pair_gauge_counter(counters: DataFrame, gauges: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """As-of join: each distinct counter row with the latest gauge row of the same meter
    in [counter_time - tolerance, counter_time] (ties: greatest power, NaN greatest).

    Equi-join on (meter_id, tolerance-wide time slot); each counter row probes its
    own slot and the one before, so the join is spread by time as well as meter.
    Both sides are de-duplicated map-side first, so copies of one row never pile
    up on one join key.
    """
    tol_us = int(tolerance_s * 1_000_000)
    c = counters.select("meter_id", F.col("time").alias("counter_time"), "total_kwh").distinct()
    c = c.withColumn("_slot", F.explode(F.array(
        F.floor(F.unix_micros("counter_time") / tol_us), F.floor(F.unix_micros("counter_time") / tol_us) - 1)))
    g = (gauges.select("meter_id", F.col("time").alias("gauge_time"), "power_kw").distinct()
         .withColumn("_slot", F.floor(F.unix_micros("gauge_time") / tol_us)))
    lower = F.col("counter_time") - F.expr(f"INTERVAL {tol_us} MICROSECONDS")
    cond = ((c["meter_id"] == g["meter_id"]) & (c["_slot"] == g["_slot"])
            & (g["gauge_time"] >= lower) & (g["gauge_time"] <= c["counter_time"]))
    joined = c.alias("c").join(g.alias("g"), cond, "left").select(
        F.col("c.meter_id").alias("meter_id"), "counter_time", "total_kwh",
        F.when(F.col("gauge_time").isNotNull(), F.struct("gauge_time", "power_kw")).alias("_g"))
    best = joined.groupBy("meter_id", "counter_time", "total_kwh").agg(F.max("_g").alias("_g"))
    return best.select("meter_id", "counter_time", "total_kwh", F.col("_g.gauge_time").alias("gauge_time"),
                       F.col("_g.power_kw").alias("power_kw"))

