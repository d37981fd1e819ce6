"""Meter registry maintenance and data-quality checks over the history tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import trimmed
from meterflow.functions.timefns import ts_lit

REGISTRY_COLUMNS = ("meter_id", "meter_type", "building", "gateway", "zone", "is_main", "description", "tags",
                    "created_at")


def not_null_violations(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows per (table, column) where a NOT NULL column is null (NaN is not null).

    One aggregation pass per table computes all its column counts at once.
    """
    parts = []
    for name, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, violations)")
                     .select(F.lit(name).alias("table_name"), F.lit("not_null").alias("rule"), "column_name",
                             F.col("violations").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """rows - distinct keys, as one (table, 'unique', key, violations) row."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(key).alias("column_name"),
        F.col("violations").cast("long"))


def split_orphans(readings: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(known, orphans): readings whose meter_id is / is not registered (exact comparison)."""
    ids = registry.select("meter_id")
    return readings.join(ids, "meter_id", "left_semi"), readings.join(ids, "meter_id", "left_anti")


def orphan_summary(orphans: DataFrame, table: str) -> DataFrame:
    """Per orphan meter id: rows and first/last time."""
    return orphans.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    ).select(F.lit(table).alias("table_name"), "meter_id", "rows", "first_time", "last_time")


def deduplicated(df: DataFrame) -> DataFrame:
    """One row per (meter_id, time): the greatest whole row (a deterministic input row).

    ``copies`` tells how many rows it stands for, ``versions`` how many of them differ
    (NaN equals NaN in Spark's grouping).
    """
    value_cols = [c for c in df.columns if c not in ("meter_id", "time")]
    per_row = df.groupBy("meter_id", "time", *value_cols).agg(F.count(F.lit(1)).alias("_n"))
    best = per_row.groupBy("meter_id", "time").agg(F.max(F.struct(*value_cols)).alias("_r"), F.sum("_n").alias("copies"),
                                                   F.count(F.lit(1)).alias("versions"))
    return best.select(*[F.col(c) if c in ("meter_id", "time") else F.col(f"_r.{c}") for c in df.columns], "copies", "versions")


def dedupe_stats(deduplicated: DataFrame, table: str) -> DataFrame:
    """Repeat and conflict counts of one history table, from its de-duplicated rows."""
    zero = F.lit(0)
    return deduplicated.agg(
        F.coalesce(F.sum("copies"), zero).cast("long").alias("rows_in"),
        F.count(F.lit(1)).cast("long").alias("rows_out"),
        F.coalesce(F.sum(F.col("copies") - F.col("versions")), zero).cast("long").alias("exact_repeats"),
        F.count_if(F.col("versions") > 1).cast("long").alias("conflicts"),
    ).select(F.lit(table).alias("table_name"), "rows_in", "rows_out", "exact_repeats", "conflicts")


def registry_audit(registry: DataFrame) -> DataFrame:
    """Meters, main feeds and meters with a building, per type, per (type, zone) and in total."""
    rows = registry.withColumn("zone", trimmed("zone"))
    return (rows.groupingSets([["meter_type", "zone"], ["meter_type"], []], "meter_type", "zone")
            .agg(F.count(F.lit(1)).alias("meters"), F.count_if(F.col("is_main")).alias("main_feeds"),
                 F.count("building").alias("with_building"))
            .select("meter_type", "zone", "meters", "main_feeds", "with_building"))


def table_coverage(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Earliest and latest time and row count of each table (nulls and 0 when empty)."""
    parts = [df.agg(F.min(col).alias("min_time"), F.max(col).alias("max_time"),
                    F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "min_time",
                                                            "max_time", "rows")
             for name, (df, col) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
