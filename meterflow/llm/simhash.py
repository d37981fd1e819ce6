"""SimHash near-duplicate detection with pivot distance tables.

Every text gets a 64-bit fingerprint: a bit is set if it is set in more than half
of the hashes of its word shingles. Fingerprints that differ in a few bits link.

The search never compares all pairs. The bits are split into four blocks; two
fingerprints that differ in at most three bits agree on one of them, so they meet in a
bucket keyed by that block. Inside a bucket, the distances of every fingerprint to fixed
reference fingerprints (pivots) are put into a table once: two fingerprints whose
distances to any pivot differ by more than the limit cannot be within it. This discards
most pairs; those that survive are verified.
A bucket with many different fingerprints is split on further bits before it is
gathered, which bounds the work of a task whatever the input holds.

A null or empty text has fingerprint zero and links like any other. Equal
fingerprints are compared once, however many documents share them. Null ids do
not take part in the choice of the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.store import stored
from meterflow.llm.words import content_key

SEED = 42
SHINGLE = 3
MAX_BITS = 3

# The most different fingerprints that one task compares with each other.
BUCKET_LIMIT = 20_000

# Reference fingerprints: alternating runs of 1, 2, 4, 8, 16 and 32 bits, and two of mixed runs.
PIVOTS = (0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF,
          0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x6996966996696996, 0x1E1E7878E1E18787)


def fingerprints_of(texts: list[bytes | None], shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprints of some texts, as unsigned 64-bit integers."""
    found = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for at, text in enumerate(texts):
        words = (text or b"").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        last = ends[shingle - 1:].tolist() or [len(joined)]
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
        ones = np.zeros(64, np.int64)
        for part in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        found[at] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return found


def with_fingerprints(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      shingle: int = SHINGLE) -> DataFrame:
    """The id and ``fingerprint`` of every row, the fingerprint as a signed 64-bit integer."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = fingerprints_of(batch.column(1).to_pylist(), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], ["doc_id", "fingerprint"])

    return rows.mapInArrow(add, rows.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema)


def _blocks(mask: int, parts: int) -> list[int]:
    """Split the bits that are set in a mask into so many masks of nearly equal size."""
    bits = [i for i in range(64) if mask >> i & 1]
    cuts = [len(bits) * j // parts for j in range(parts + 1)]
    return [sum(1 << i for i in bits[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _close_pairs(marks: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within the limit, from the pivot table of some fingerprints."""
    table = np.bitwise_count(marks[:, None] ^ np.array(PIVOTS, np.uint64)).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    marks, table = marks[order], table[order]
    reach = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    for i in range(len(marks) - 1):
        rest = slice(i + 1, reach[i])
        near = np.abs(table[rest] - table[i]).max(axis=1, initial=0) <= max_bits
        left = np.nonzero(near)[0] + i + 1
        hits = left[np.bitwise_count(marks[left] ^ marks[i]) <= max_bits]
        if len(hits):
            yield order[i], order[hits]


def _links_in(bucket: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs of a bucket, one fewer than members at most."""
    tops = np.arange(len(bucket))
    for i, others in _close_pairs(bucket, max_bits):
        met = np.unique(np.append(tops[others], tops[i]))
        if len(met) > 1:  # at most once for each member, however many pairs are close
            tops[np.isin(tops, met)] = met[0]
    moved = np.nonzero(tops != np.arange(len(bucket)))[0]
    return bucket[moved], bucket[tops[moved]]


def close_links(marks: DataFrame, max_bits: int = MAX_BITS, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``marks`` has one column of different fingerprints. Not every close pair is
    listed, but each is connected through listed ones.
    """
    name = marks.columns[0]
    masks = _blocks((1 << 64) - 1, max_bits + 1)
    keyed = marks.select(F.col(name).alias("mark"), F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    buckets = []
    while True:
        keyed = keyed.withColumn("key", F.col("mark").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        large = stored(sizes.where(F.col("n") > limit), "large-buckets")
        masks = [r["mask"] % (1 << 64) for r in large.select("mask").distinct().collect()]  # a fixed set, whatever the input
        split = [m for m in masks if 64 - m.bit_count() > 14]  # with fewer free bits a bucket is small by itself
        small = keyed if not split else keyed.join(large.where(F.col("mask").isin([_signed(m) for m in split])),
                                                   ["mask", "key"], "left_anti")
        buckets.append(small.groupBy("mask", "key").agg(F.collect_list("mark").alias("marks")).where(F.size("marks") > 1)
                       .select("marks"))
        if not split:
            break
        finer = F.create_map(*[x for m in split for x in (F.lit(_signed(m)), F.array(
            *[F.lit(_signed(m | part)) for part in _blocks(~m & ((1 << 64) - 1), max_bits + 1)]))])
        keyed = (keyed.join(large.select("mask", "key"), ["mask", "key"], "left_semi")
                 .select("mark", F.explode(finer[F.col("mask")]).alias("mask")))
    found = buckets[0]
    for more in buckets[1:]:
        found = found.union(more)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [_links_in(m.values.to_numpy().view(np.uint64), max_bits) for m in batch.column(0)]
            a, b = (np.concatenate([e[k] for e in ends] or [np.zeros(0, np.uint64)]).view(np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return found.mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id reachable by links) of every row."""
    marked = stored(with_fingerprints(documents, text, doc_id, shingle), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint")


def one_of_each_group(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """The input rows without near-duplicates: of each group the row with the smallest id stays.

    Rows without an id come last. Where rows of a group share the smallest id, the
    digest of the text decides, and of equal rows one stays. Rows with the same id but
    texts that are no near-duplicates are in groups of their own, so each stays.
    """
    order = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("id"),
                     content_key(F.col(text)).alias("content"))
    rows = documents.select(order.alias("row"), F.struct("*").alias("document"))
    chosen = near_duplicates(rows.select("row", f"document.`{text}`"), text, "row", shingle, max_bits).select(
        F.col("component_id").alias("row")).distinct()
    return rows.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
