"""Benchmark decontamination by winnowed fingerprints.

A window is ``WINDOW`` consecutive words of a benchmark item; a shorter item is
one window. Every window keeps the smallest hash among its word k-grams. A
document that holds the same window keeps the same hash at the same place, so an
equality join of these fingerprints finds every shared window. Each hit is then
extended to the whole window and compared word by word.

Documents with equal texts are compared once. Null texts have no words; items
without words match nothing; repeated items and rows count once per row and id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.store import stored
from meterflow.llm.words import content_key, gram_hashes, lower_ascii, tokens

WINDOW = 10

# A fingerprint holds its word position in the low bits and 34 bits of hash above.
# Positions reach past the longest string that Spark can hold.
POSITION_BITS = 30
POSITION = (1 << POSITION_BITS) - 1


def _with_words(rows: DataFrame, text: str, *keep: Column) -> DataFrame:
    words = tokens(lower_ascii(F.col(text)))
    split = rows.select(*keep, F.coalesce(words, F.array().cast("array<string>")).alias("words"))
    return split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))


def _fingerprints(rows: DataFrame, size: int) -> DataFrame:
    """Add ``marks``: for each window of ``size`` words, its smallest k-gram hash and where it stands."""
    gram = (size + 1) // 2
    placed = rows.withColumn("grams", F.transform(
        gram_hashes(F.col("hashes"), gram, seed=size),
        lambda h, i: h.bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long"))))
    grams = F.col("grams")
    if size == gram:
        return placed.withColumn("marks", grams)
    lowest = F.transform(grams, lambda h, i: F.least(h, *[F.get(grams, i + j) for j in range(1, size - gram + 1)]))
    return placed.withColumn("marks", F.slice(lowest, 1, F.greatest(F.size(grams) - (size - gram), F.lit(0))))


def _window_text(words: Column, start: Column, size: Column) -> Column:
    return F.concat_ws(" ", F.transform(F.sequence(start, start + size - 1), lambda i: F.get(words, i.cast("int"))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, list[int]]:
    """Every item's windows with their fingerprints, and the window lengths that occur (``window`` at most)."""
    items = _with_words(benchmark, "text", F.col("item_id").cast("string").alias("item_id"))
    items = items.withColumn("size", F.least(F.size("words"), F.lit(window))).where("size > 0")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # no more than ``window`` numbers
    parts = []
    for size in sizes or [window]:
        marked = _fingerprints(items.where(F.col("size") == size), size)
        # An outer explode: the plain one would add a filter that computes the marks once more per word.
        placed = marked.select("item_id", "size", "words", F.posexplode_outer("marks").alias("start", "mark"))
        placed = placed.where("mark IS NOT NULL")
        parts.append(placed.select(
            "item_id", "size", F.col("mark").bitwiseAND(F.lit(~POSITION)).alias("hash"),
            (F.col("mark").bitwiseAND(F.lit(POSITION)) - F.col("start")).cast("int").alias("offset"),
            _window_text(F.col("words"), F.col("start"), F.col("size")).alias("window")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found, sizes


def leaked_windows(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Windows that documents share with the benchmark, by content key of the text.

    The first table has one row per distinct text with a hit: ``content`` and
    ``hits``, an array of (start, size, window). The second gives the item ids
    of each window.
    """
    windows, sizes = benchmark_windows(benchmark, window)
    index = windows.select("hash", "offset", "size", "window").distinct()
    words = _with_words(documents, "text", content_key(F.col("text")).alias("content"))
    marks = None
    for size in sizes:
        part = _fingerprints(words, size).select("content", F.explode(F.array_distinct("marks")).alias("mark"))
        marks = part if marks is None else marks.union(part)
    if marks is None:
        marks = words.select("content", F.lit(0).cast("long").alias("mark")).where(F.lit(False))
    marks = marks.select("content", F.col("mark").bitwiseAND(F.lit(~POSITION)).alias("hash"),
                         F.col("mark").bitwiseAND(F.lit(POSITION)).cast("int").alias("position"))
    candidates = stored(marks.join(index, "hash").withColumn("start", F.col("position") - F.col("offset")).where("start >= 0")
                        .groupBy("content").agg(F.collect_set(F.struct("start", "size", "window")).alias("candidates")), "candidates")
    # Few texts are candidates. Their keys alone, in a table of known size, can be broadcast further than all that is
    # known of them, and then no other text is shuffled; equal texts are combined before.
    asked = stored(candidates.select("content"), "candidate-keys")
    texts = (documents.select(content_key(F.col("text")).alias("content"), "text").join(asked, "content", "left_semi")
             .dropDuplicates(["content"]).join(candidates, "content"))
    split = texts.select("content", "candidates", tokens(lower_ascii(F.col("text"))).alias("words"))
    same = F.filter("candidates", lambda c: (c["start"] + c["size"] <= F.size("words"))
                    & (_window_text(F.col("words"), c["start"], c["size"]) == c["window"]))
    # The filter stands above an aggregation: pushed further down, it would split the text again for every candidate.
    hits = split.select("content", F.array_sort(same).alias("hits")).dropDuplicates(["content"]).where(F.size("hits") > 0)
    return hits, windows.select("window", "item_id").distinct()


def _covered(hits: Column) -> Column:
    """Words inside at least one hit; hits are sorted by start."""
    def add(state: Column, hit: Column) -> Column:
        end = (hit["start"] + hit["size"]).cast("long")
        fresh = end - F.greatest(state["end"], hit["start"].cast("long"))
        return F.struct((state["n"] + F.greatest(fresh, F.lit(0).cast("long"))).alias("n"),
                        F.greatest(state["end"], end).alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(hits, F.struct(zero.alias("n"), zero.alias("end")), add, lambda state: state["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per distinct contaminated text: ``content`` key, ``n_hit`` words and the sorted ``items`` found in it."""
    hits, owners = leaked_windows(documents, benchmark, window)
    found = F.explode(F.array_distinct(F.transform("hits", lambda h: h["window"])))
    return (hits.select("content", _covered(F.col("hits")).alias("n_hit"), found.alias("window"))
            .join(owners, "window").groupBy("content", "n_hit")
            .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
