"""Shards of bounded size by extendible hashing.

Every row has an address of 128 bits: a hash of its contents, then a number of its
own, which tells equal rows apart. A directory maps address prefixes to shards. It
starts with one shard for everything; only a shard above the byte limit splits on
its next bit, until each fits. The sizes of twelve levels of splits come from one
aggregation, so that even millions of shards take few passes over the addresses.

A row above the limit has a shard to itself. Null texts have no bytes; null ids and
repeated rows are placed like all others. An empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.store import stored

SHARD_BYTES = 32 << 20
LEVELS = 12
ADDRESS_BITS = 128


def _prefix(depth: int) -> Column:
    return F.substring("address", 1, depth)


def assign_shards(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` of text and the ``shard`` of every row, named by its address prefix."""
    def bits(value: Column) -> Column:
        return F.lpad(F.bin(value), 64, "0")

    placed = documents.select(F.col(doc_id).alias("doc_id"),
                              F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                              F.xxhash64(doc_id, text).alias("hash"), F.monotonically_increasing_id().alias("number"))
    # Stored, because the numbers must not change between the passes.
    rows = stored(placed, "addresses").select(
        "doc_id", "n_bytes", F.concat(bits(F.col("hash")), bits(F.xxhash64("number"))).alias("address"))
    done, depth = [], 0
    while True:
        first, depth = (0 if depth == 0 else depth + 1), min(depth + LEVELS, ADDRESS_BITS)
        cells = rows.groupBy(_prefix(depth).alias("cell")).agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n"))
        levels = cells.select("cell", "size", "n", F.explode(F.sequence(F.lit(first), F.lit(depth))).alias("level"))
        levels = levels.withColumn("prefix", F.expr("substring(cell, 1, level)"))
        fitting = (levels.groupBy("level", "prefix").agg(F.sum("size").alias("total"), F.sum("n").alias("rows"))
                   .where((F.col("total") <= limit) | (F.col("rows") == 1)).select("level", "prefix"))
        leaves = (levels.join(fitting, ["level", "prefix"], "left_semi").groupBy("cell")
                  .agg(F.min(F.struct("level", "prefix")).alias("leaf")).select("cell", F.col("leaf.prefix").alias("prefix")))
        directory = stored(cells.join(leaves, "cell", "left").select("cell", "prefix"), "directory")
        found = rows.withColumn("cell", _prefix(depth)).join(directory, "cell")
        done.append(found.where("prefix IS NOT NULL").select("doc_id", "n_bytes", F.concat(F.lit("s"), "prefix").alias("shard")))
        if depth == ADDRESS_BITS or directory.where("prefix IS NULL").isEmpty():
            break
        rows = found.where("prefix IS NULL").select("doc_id", "n_bytes", "address")
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def write_shards(documents: DataFrame, shards: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write the rows of a table with unique ids to one folder per shard."""
    placed = documents.join(shards.select(F.col("doc_id").alias(doc_id), "shard"), doc_id)
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
