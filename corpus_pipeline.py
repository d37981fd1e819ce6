"""From raw documents to token ids, in five stages.

Rejected documents go, one of each group of near-duplicates stays, documents that hold
benchmark passages go, personal data is replaced, and what is left is encoded, with the
text that the ids decode to beside them. Each stage is written before the next one
starts, so a lost executor repeats one stage at most.

Null texts count as empty: they have no words, and the first stage rejects them. Of
repeated rows one stays, of near-duplicates the one with the smallest id. Empty tables
pass through all stages. Further columns are kept, but for ``n_tokens`` and ``ids``, which
the last stage replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe
from meterflow.llm.decontamination import contamination
from meterflow.llm.jobs import read, read_vocabulary
from meterflow.llm.pii import find_personal_data
from meterflow.llm.quality import passes, quality_ledger
from meterflow.llm.simhash import one_of_each_group
from meterflow.llm.store import stored
from meterflow.llm.words import content_key


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the latest quality policy keeps."""
    # An explode instead of a filter, which Spark would push down and so measure every text twice.
    kept = quality_ledger(docs).select(F.explode(F.when(passes(), F.array("document"))).alias("document"))
    return kept.select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    # Stored, so that its size is known: a small table is broadcast and no text is shuffled.
    leaked = stored(contamination(docs, read(spark, sf_dir, "benchmark")).select(F.col("content").alias("_content")).distinct(), "leaked")
    return docs.withColumn("_content", content_key(F.col("text"))).join(leaked, "_content", "left_anti").drop("_content")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by its kind; ``n_chars`` follows where a text changes."""
    found = find_personal_data(docs, redacted=True)
    changed = {"text": F.col("redacted")}
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(F.col("document.n_chars"))
    return found.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as unsigned 32-bit integers; ``text`` is what they decode to."""
    encoded = bpe.encode(docs, read_vocabulary(), decoded=True)
    kept = [F.col(f"document.`{c}`") for c in encoded.schema["document"].dataType.names if c not in ("text", "n_tokens", "ids")]
    return encoded.select(*kept, F.col("decoded").cast("string").alias("text"),
                          (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
