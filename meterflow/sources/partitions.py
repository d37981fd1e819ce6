"""Stored tables whose live partitions are listed, so that files never change.

A store is a folder of tables kept by UTC date. A delivery adds partitions, merging puts
one partition in the place of many, retention withdraws those of old dates. No step changes
or removes a file: each ends by adding one small file to a list beside the tables and takes
effect with it, for all tables at once. What was interrupted before is not in the list, so
nobody reads it, and the same step can simply run again.

A delivery is named by a digest of its rows. Delivered again - by a rerun, or by a stream
that lost its checkpoint - it finds itself in the list and adds nothing.

The list is kept in generations, of which the newest two count. Merging opens a new one
with what is live at the time, so the list stays as short as the store has partitions,
while whoever still adds to the generation before is not overlooked. Ingest may run at any
time; of merging and retention one job at a time may work on a store. Storage rules may
delete files of partitions that have long been withdrawn, and older generations.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.timefns import utc_date

LIST, GENERATION = "partitions", "generation={:08d}"
ENTRY = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("date", T.DateType()), T.StructField("batch", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("landed", T.BooleanType()),  # from meters, so that the reading received last counts; others stay as they are
    T.StructField("live", T.BooleanType())])
RECEIVED = T.StructField("received_at", T.TimestampType())
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without one
MERGED = "merged-"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files or folders that match a path pattern, sorted."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return sorted(f.getPath().getName() for f in found or ())


def _generations(spark: SparkSession, store: str) -> list[str]:
    return _matching(spark, os.path.join(store, LIST, "*"))


def is_store(spark: SparkSession, folder: str) -> bool:
    """Whether a folder of tables has a list of live partitions."""
    return bool(_generations(spark, folder))


def _state(spark: SparkSession, store: str, generations: Sequence[str]) -> DataFrame:
    if not generations:
        return spark.createDataFrame([], ENTRY)
    root = os.path.join(store, LIST)
    entries = spark.read.schema(ENTRY).option("basePath", root).parquet(*[os.path.join(root, g) for g in generations])
    return entries.groupBy("table", "date", "batch").agg(
        F.max("rows").alias("rows"), F.max("landed").alias("landed"), F.min("live").alias("live"))


def live_partitions(spark: SparkSession, store: str) -> DataFrame:
    """The live partitions of a store: table, date, batch, rows and whether these landed from meters."""
    return _state(spark, store, _generations(spark, store)[-2:]).where("live")


def record(store: str, entries: DataFrame, generation: str | None = None) -> None:
    """Add entries to the list, in one file and so at once; its folder is its own, so that others may add at the same time."""
    generation = generation or (_generations(entries.sparkSession, store) or [GENERATION.format(1)])[-1]
    entries.select(*ENTRY.names).coalesce(1).write.parquet(os.path.join(store, LIST, generation, f"entry={uuid.uuid4().hex}"))


def withdraw(store: str, partitions: DataFrame) -> None:
    """Take partitions out of the list; their files stay."""
    record(store, partitions.withColumn("live", F.lit(False)))


def renew_list(spark: SparkSession, store: str) -> None:
    """Open a generation that begins with what is live, and with what is withdrawn but still listed in the one before."""
    *older, newest = _generations(spark, store)
    state = _state(spark, store, [*older[-1:], newest])
    listed = _state(spark, store, [newest]).select("table", "date", "batch").withColumn("listed", F.lit(True))
    same = [state[c].eqNullSafe(listed[c]) for c in ("table", "date", "batch")]
    kept = state.join(listed, same, "left").where("live OR listed").select(*[state[c] for c in ENTRY.names])
    record(store, kept, GENERATION.format(int(newest.split("=")[1]) + 1))


def digest(rows: DataFrame) -> str:
    """A name for a set of rows that does not depend on their order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return rows.agg(F.md5(F.concat_ws(" ", F.count("*").cast("string"), *sums)).alias("digest")).first()["digest"]


def is_listed(spark: SparkSession, store: str, batch: str) -> bool:
    """Whether a batch was delivered before, live still or not."""
    return not _state(spark, store, _generations(spark, store)[-2:]).where(F.col("batch") == batch).isEmpty()


def write_partitions(rows: DataFrame, store: str, table: str, batch: str, landed: bool) -> DataFrame:
    """Write rows by date under the name of their batch; returns the entries that make them live once recorded."""
    spark, root = rows.sparkSession, table_path(store, table)
    (rows.withColumn("date", utc_date("time")).withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(root))
    own = os.path.join(root, "date=*", f"batch={batch}")
    if not _matching(spark, own):
        return spark.createDataFrame([], ENTRY)
    stored = spark.read.schema("time timestamp, date date").option("basePath", root).parquet(own)
    return stored.groupBy("date").agg(F.count("*").alias("rows")).select(
        F.lit(table).alias("table"), "date", F.lit(batch).alias("batch"), "rows", F.lit(landed).alias("landed"), F.lit(True).alias("live"))


def _read(spark: SparkSession, store: str, table: str, fields: Iterable[T.StructField], partitions: Sequence[Row]) -> DataFrame:
    """The rows of some partitions as stored, with their date."""
    schema, root = T.StructType([*fields, T.StructField("date", T.DateType())]), table_path(store, table)
    if not partitions:
        return spark.createDataFrame([], schema)
    paths = [os.path.join(root, f"date={p['date'] or NO_DATE}", f"batch={p['batch']}") for p in partitions]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def _settled(landed: DataFrame, values: Sequence[str]) -> DataFrame:
    """Of several readings of one meter and time, the one received last."""
    newest = F.max(F.struct("received_at", *values)).alias("newest")
    return landed.groupBy("date", "time", "meter_id").agg(newest).select("date", "time", "meter_id", "newest.*")


def _values(schema: T.StructType) -> list[str]:
    return [c for c in schema.names if c not in ("time", "meter_id")]


def read_stored(spark: SparkSession, store: str, table: str, schema: T.StructType | str, dates: tuple[dt.date, dt.date] | None = None,
                settle: bool = True) -> DataFrame:
    """A table of a store: the rows of its live partitions, of the given dates if any.

    Only dates on which several deliveries landed are grouped to settle repeated readings;
    merged dates are read as they are.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    live = live_partitions(spark, store).where(F.col("table") == table)
    if dates:
        live = live.where(F.col("date").between(*dates))
    live = live.collect()  # names of folders: one for each merged date and for each delivery since
    landings = Counter(p["date"] for p in live if p["landed"])
    several = [p for p in live if settle and p["landed"] and landings[p["date"]] > 1]
    found = _read(spark, store, table, schema.fields, [p for p in live if p not in several])
    if several:
        landed = _settled(_read(spark, store, table, [*schema.fields, RECEIVED], several), _values(schema))
        found = found.select(*schema.names, "date").unionByName(landed.select(*schema.names, "date"))
    return (found.where(F.col("date").between(*dates)) if dates else found).select(*schema.names)


def files_by_date(spark: SparkSession, store: str, table: str) -> Counter[dt.date]:
    """How many files hold the live rows of each date."""
    live = live_partitions(spark, store).where(F.col("table") == table).collect()
    folders = (f.split("/date=")[-1].split("/")[0] for f in _read(spark, store, table, [], live).inputFiles())
    return Counter(dt.date.fromisoformat(d) for d in folders if d != NO_DATE)


def merge_dates(spark: SparkSession, store: str, table: str, schema: T.StructType, before: dt.date, rows_per_file: int = 5_000_000) -> None:
    """Give every date before ``before`` one partition of few files in place of many.

    Readings that landed from meters are settled, other rows stay as they are, repeats
    included. Stops with an error, before anything takes effect, if a row was lost, added or
    changed. A date that late readings have reached since is merged again.
    """
    files = files_by_date(spark, store, table)
    live = live_partitions(spark, store).where((F.col("table") == table) & (F.col("date") < F.lit(before))).collect()
    fields = [*schema.fields, RECEIVED]
    for landed in (False, True):
        own = [p for p in live if p["landed"] == landed and files[p["date"]] > 1]
        parts = Counter(p["date"] for p in own)
        own = [p for p in own if parts[p["date"]] > 1 or not p["batch"].startswith(MERGED)]
        if not own:
            continue
        old = spark.createDataFrame(own, ENTRY)
        rows = _read(spark, store, table, fields, own)
        if landed:
            rows = _settled(rows, _values(schema))
        sizes = old.groupBy("date").agg(F.ceil(F.sum("rows") / rows_per_file).alias("files"))
        # Spread over the files by meter and hour, so that a busy meter fills no file alone.
        place = F.pmod(F.xxhash64("meter_id", F.date_trunc("hour", "time")), "files").alias("file")
        arranged = rows.join(sizes, "date").select("*", place).repartition("date", "file").sortWithinPartitions("date", "meter_id", "time")
        names = [f.name for f in fields]
        batch = MERGED + digest(old.select("date", "batch"))
        new = write_partitions(arranged.select(*names), store, table, batch, landed)
        merged = _read(spark, store, table, fields, new.collect())
        if digest(merged.select(*names)) != digest(rows.select(*names)):
            raise RuntimeError(f"{table}: the merged rows are not those stored before; nothing was changed")
        record(store, new.union(old.withColumn("live", F.lit(False))))
