"""Runnable corpus jobs: ``job(spark, tables_dir) -> DataFrame`` over the tables of one folder.

Each job applies one operator to its whole table and returns one row per
document, with digests where the real output is long text or token ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe
from meterflow.llm.decontamination import contamination
from meterflow.llm.divergence import source_divergence
from meterflow.llm.lengths import length_histogram
from meterflow.llm.mixture import mix_sources
from meterflow.llm.periodicity import periodic_runs
from meterflow.llm.pii import KINDS, find_personal_data
from meterflow.llm.quality import passes, policy_ablation, quality_ledger
from meterflow.llm.sharding import assign_shards
from meterflow.llm.simhash import near_duplicates
from meterflow.llm.substrings import without_repeated_passages
from meterflow.llm.suffixes import without_repeated_strings
from meterflow.llm.words import PUNCTUATION_RUN, content_key


RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The token ranks in a folder of tokenizer files, by default that named by TOKENIZER_DIR."""
    return bpe.read_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares in windows of ten words."""
    documents = read(spark, tables_dir, "documents")
    found = contamination(documents, read(spark, tables_dir, "benchmark"))
    found = found.select("content", "n_hit", F.size("items").alias("n_items"),
                         F.concat_ws(",", "items").alias("items"))
    n_words = F.size(F.array_remove(F.split("text", PUNCTUATION_RUN), ""))
    rows = documents.select("doc_id", F.coalesce(F.when(F.col("text").isNotNull(), n_words), F.lit(0)).cast("long").alias("n_words"),
                            content_key(F.col("text")).alias("content"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(found, "content", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, rule bits and verdict of every document."""
    ledger = quality_ledger(read(spark, tables_dir, "documents"))
    base = F.col("failed").bitwiseAND(F.lit(3)) != 0
    return ledger.select(F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", base.alias("base_failed"), passes().alias("kept"), "failed")


def rule_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every quality policy and rule: documents kept, failed, and rejected by that rule alone."""
    return policy_ablation(quality_ledger(read(spark, tables_dir, "documents")).select("failed"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, each shard within the byte limit."""
    return assign_shards(read(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = read_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded, ranks).select(
        F.col("document.doc_id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Corpus size and share of whole documents for every encoded length and the usual context limits."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, read_vocabulary(tokenizer_dir))
    return length_histogram(encoded.select((F.octet_length("ids") / 4).alias("n_tokens")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in every document, and how often each kind occurs."""
    found = find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = KINDS[:4]
    return found.select(F.col("document.doc_id").alias("doc_id"), *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document without the strings of 50 bytes that documents of smaller ids hold."""
    kept = without_repeated_strings(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document without the passages of 20 words that occur earlier."""
    kept = without_repeated_passages(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms by which they stand out."""
    return source_divergence(read(spark, tables_dir, "documents"))


def run_digests(documents: DataFrame) -> DataFrame:
    """The runs of every document: their number, the longest one, and digests of all of them and of the collapsed text."""
    runs = F.col("runs")
    # Longest first; then the smallest start and period, which negation puts last in order.
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                               (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    found = periodic_runs(documents).withColumn("longest", longest)
    return found.select(
        F.col("document.doc_id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def weights_in_turn(sources: Sequence[str | None]) -> list[float]:
    """Weights 5, 2 and 1 in turn."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix_sources(read(spark, tables_dir, "documents"), weights_in_turn)
