"""Mixing sources to target weights, in blocks of equal length.

Each source gets a share of the mix by its weight, but is repeated a limited number of
times at most; what it cannot take goes to the others. The targets are turned into whole
blocks by Sainte-Lague apportionment: every next block goes to the source with the highest
quotient of its target and an odd number, 1 for its first block, 3 for its second and so
on. The blocks of a source are dealt to its shards in the same way.

A shard is a part of a source by a seeded hash. Its documents stand in a seeded order, and
its quota of blocks is read from there, beginning again at the first document if the quota
is longer than the shard. So a rerun takes the same words, and no shard needs to know more
than its own quota.

Null and empty texts have no words; nothing is taken from them. Null is a source of its
own. Rows with equal ids and sizes may change places with each other. A table without any
word has targets of zero, an empty one gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.store import stored
from meterflow.llm.words import space_words

BLOCK = 256  # words, fewer if a source has a small target
BLOCKS_AT_LEAST = 200  # in the smallest target, so that rounding to blocks changes it little
SHARD_ROWS = 2_000
MAX_SHARDS = 1 << 16  # beyond it shards grow, not their number


def capped_targets(weights: np.ndarray, limits: np.ndarray, total: float) -> np.ndarray:
    """Split a total by weight, none above its limit; what is above goes to the others by weight."""
    targets, open_ = np.zeros(len(weights)), np.ones(len(weights), bool)
    while open_.any():
        rest = total - limits[~open_].sum()
        targets[open_] = rest * weights[open_] / weights[open_].sum()
        above = open_ & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        open_ &= ~above
    return targets


def apportion(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Whole seats by the highest quotients vote / (2 * seats so far + 1), none above its limit.

    A divisor near the right one gives almost all seats at once. The rest are given or taken
    back one by one.
    """
    seats = min(seats, int(limits.sum()))
    given = np.zeros(len(votes), np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return given
    low, high = 0.0, 2.0 * votes.max() + 1
    for _ in range(100):
        divisor = (low + high) / 2
        given = np.minimum(np.floor(votes / divisor + 0.5), limits).astype(np.int64)
        if given.sum() == seats or high - low <= 1e-12 * high:
            break
        low, high = (divisor, high) if given.sum() > seats else (low, divisor)
    while given.sum() != seats:
        if given.sum() > seats:
            last = np.where(given > 0, votes / np.maximum(2 * given - 1, 1), np.inf)
            given[len(last) - 1 - int(np.argmin(last[::-1]))] -= 1
        else:
            given[int(np.argmax(np.where(given < limits, votes / (2 * given + 1), -1.0)))] += 1
    return given


def mix_sources(documents: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]], share: float = 1.5,
                repeats: int = 2, seed: int = 0, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """How much of every document a mix of ``share`` times all words takes.

    ``weigh`` gives the weight of each source from the list of them, in code point order with
    null last. Returned are ``doc_id``, ``size`` in words, ``source_size``, the ``target`` of its
    source and the words ``taken``, repeats counted: ``repeats`` times its size at most.
    """
    words = F.coalesce(F.size(space_words(F.col(text))), F.lit(0))
    sized = documents.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                             F.when(F.col(text).isNull(), 0).otherwise(words).cast("long").alias("size"))
    sized = stored(sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size")), "sizes")

    # One row for each source, as the weights have; then one for each shard, whose number is limited.
    found = sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    found = sorted(found, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = np.array([r["size"] for r in found], np.int64)
    weights = np.array(weigh([r["source"] for r in found]), float)
    targets = capped_targets(weights, repeats * sizes.astype(float), share * float(sizes.sum()))
    rows = max(SHARD_ROWS, -(-sum(r["n"] for r in found) // MAX_SHARDS))
    plan = documents.sparkSession.createDataFrame(
        [(r["source"], i, -(-r["n"] // rows), int(sizes[i]), float(targets[i])) for i, r in enumerate(found)],
        "source string, number int, shards long, source_size long, target double")
    placed = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "place", "number", F.pmod(F.xxhash64("place"), "shards").alias("shard"), "source_size", "target")

    shards = placed.groupBy("number", "shard").agg(F.sum("size").alias("size")).orderBy("number", "shard").collect()
    positive = targets[targets > 0]
    block = int(min(BLOCK, max(1, positive.min() // BLOCKS_AT_LEAST))) if len(positive) else 1
    owner, shard_sizes = (np.array([r[c] for r in shards], np.int64) for c in ("number", "size"))
    limits = repeats * shard_sizes // block
    own_limits = np.bincount(owner, limits, len(found)).astype(np.int64) if len(found) else limits
    quotas = apportion(targets, round(float(targets.sum()) / block), own_limits)
    quota = np.zeros(len(shards), np.int64)
    for number, blocks in enumerate(quotas.tolist()):
        own = owner == number
        quota[own] = apportion(shard_sizes[own].astype(float), blocks, limits[own])
    dealt = documents.sparkSession.createDataFrame(
        [(r["number"], r["shard"], r["size"], int(q) * block) for r, q in zip(shards, quota)],
        "number int, shard long, shard_size long, quota long")

    before = Window.partitionBy("number", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    rounds = F.when(F.col("shard_size") > 0, F.expr("quota div shard_size")).otherwise(0)
    once_more = F.least(F.greatest(F.col("quota") - F.col("rounds") * F.col("shard_size") - F.col("start"), F.lit(0)), "size")
    return (placed.withColumn("start", start).join(dealt, ["number", "shard"]).withColumn("rounds", rounds)
            .select("doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + once_more).cast("long").alias("taken")))
