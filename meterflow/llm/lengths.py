"""Exact token counts for every context limit, from one histogram of encoded lengths.

Documents are counted by encoded length once. Suffix sums over the histogram then
answer, for any context limit, how many documents are longer, how many tokens the
corpus has, and how many remain if texts are cut at the limit. A null or empty text
has length zero. Without any document, the shares are null and all else is zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.store import stored

# Lengths are summed in blocks first, so that no task needs the whole histogram.
BLOCK = 1024

# Usual context limits.
LIMITS = (512, 1024, 2048, 4096, 8192, 16_384, 32_768, 65_536, 131_072)


def length_histogram(lengths: DataFrame, column: str = "n_tokens", limits: Sequence[int] = LIMITS) -> DataFrame:
    """Per encoded length: ``n_docs`` and the suffix sums that make it a context limit.

    ``limits`` are answered too, whether or not a document has that length.

    ``n_longer`` documents exceed the limit, ``tokens_truncated`` is the corpus size
    if every document is cut there, ``tokens_whole`` the tokens of documents that
    fit, and ``share_fitting`` the quantile of the limit.
    """
    counts = lengths.groupBy(F.col(column).cast("long").alias("length")).agg(F.count("*").alias("n_docs"))
    # Stored, because it is read twice and must not encode the texts again.
    counts = stored(counts, "length-counts")
    asked = lengths.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, limits)).cast("array<long>")).alias("length"), F.lit(0).alias("n_docs"))
    counts = counts.union(asked).groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
    counts = counts.withColumn("block", F.floor(F.col("length") / BLOCK)).withColumn("tokens", F.col("length") * F.col("n_docs"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0).cast("long")
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum")).select(
        "block", F.coalesce(F.sum("docs").over(later), zero).alias("docs_later"),
        F.sum("docs").over(every).alias("docs_all"), F.sum("sum").over(every).alias("tokens_all"),
        F.coalesce(F.sum("sum").over(later), zero).alias("tokens_later"))
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    joined = counts.join(blocks, "block").select(
        "length", "n_docs", "docs_all", "tokens_all",
        (F.col("docs_later") + F.coalesce(F.sum("n_docs").over(inside), zero)).alias("n_longer"),
        (F.col("tokens_later") + F.coalesce(F.sum("tokens").over(inside), zero)).alias("tokens_longer"))
    fitting = F.col("tokens_all") - F.col("tokens_longer")
    return joined.select("length", "n_docs", "n_longer", F.col("tokens_all").alias("tokens_total"),
                         fitting.alias("tokens_whole"),
                         (fitting + F.col("length") * F.col("n_longer")).alias("tokens_truncated"),
                         (F.try_divide(F.col("docs_all") - F.col("n_longer"), "docs_all")).alias("share_fitting"))


def length_at_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least this share of the documents does not exceed: column ``length``."""
    return histogram.where(F.col("share_fitting") >= share).agg(F.min("length").alias("length"))
