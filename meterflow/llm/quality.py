"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores one bit per failed
rule beside the measurements, so that any policy - a named, versioned set of
rules that reject - is a single bitwise AND, and the effect of leaving one rule
out is counted from the ledger without reading a text again.

Null and empty texts have no words and fail the length rule. Repeated rows are
judged one by one. Input columns travel inside one struct, so their names never
clash with the measurements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import SPACE_RUN, gram_hashes, space_words

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Letters with the marks that belong to them, so that scripts with vowel signs count in full.
LETTERS = r"[\p{L}\p{M}]+"
CAPITALS = r"\p{Lu}+"
TRAILING_LINE = r"(?md)(?:\.\.\.|\u2026)[ \t\r]*$"
BULLET_LINE = r"(?md)^[ \t]*[-*\u2022\u25CF\u2023][ \t]+[^ \t\r\n]"

# Rule names in bit order. New rules are appended, so stored ledgers stay valid.
RULES = ("too_short", "repeated_words", "symbols", "word_length", "repeated_lines",
         "few_letters", "capitals", "trailing_lines", "bullet_lines")

# Which rules reject, by policy version.
POLICIES = {
    1: ("too_short", "repeated_words"),
    2: ("too_short", "repeated_words", "symbols", "word_length", "repeated_lines"),
    3: RULES,
}
LATEST_POLICY = 3


def _failures() -> dict[str, Column]:
    n, lines = F.col("n_words"), F.col("n_lines")
    return {
        "too_short": n < 20,
        "repeated_words": 100 * F.col("n_repeat_words") > 30 * n,
        "symbols": 100 * F.col("n_symbols") > 25 * n,
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "repeated_lines": 100 * F.col("n_dup_lines") > 40 * lines,
        "few_letters": 100 * F.col("n_letters") < 50 * F.col("word_chars"),
        "capitals": 100 * F.col("n_capitals") > 50 * F.col("n_letters"),
        "trailing_lines": 100 * F.col("n_trailing_lines") > 30 * lines,
        "bullet_lines": 100 * F.col("n_bullet_lines") > 90 * lines,
    }


def _characters(pattern: str) -> Column:
    """How many characters of ``body`` the matches of a pattern hold."""
    return (F.length("body") - F.length(F.regexp_replace("body", pattern, ""))).cast("long")


def _repeat_words(windows: Column, ranked: Column, starts: Column) -> tuple[Column, Column, Column]:
    """Three steps from window hashes to the number of words inside repeated windows."""
    has_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    in_order = F.when(has_repeat, F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    repeated = F.filter(ranked, lambda e, j: (F.get(ranked, j - 1)["h"] == e["h"]).eqNullSafe(True)
                        | (F.get(ranked, j + 1)["h"] == e["h"]).eqNullSafe(True))
    found = F.array_sort(F.transform(repeated, lambda e: e["i"]))
    # Each repeated window adds the words up to the next one, its whole length at most.
    added = F.transform(starts, lambda s, j: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, j + 1) - s,
                                                                                      F.lit(REPEAT_WINDOW))))
    total = F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))
    return in_order, found, total


def quality_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``document`` (all input columns), measurements and ``failed`` (rule bits).

    Measurements are ``n_words``, ``word_chars`` (code points inside words),
    ``n_symbols``, ``n_lines`` (lines that hold a word), ``n_dup_lines`` (those
    equal to an earlier line), ``n_letters`` and ``n_capitals`` (code points),
    ``n_trailing_lines`` (lines that end in an ellipsis), ``n_bullet_lines`` and
    ``n_repeat_words`` (words inside windows of eight words that the text holds
    more than once).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(F.struct("*").alias("document"), body.alias("body"), space_words(body).alias("words"))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = split.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("body", SPACE_RUN, "")).cast("long").alias("word_chars"),
        _characters(SYMBOLS).alias("n_symbols"),
        _characters(LETTERS).alias("n_letters"),
        _characters(CAPITALS).alias("n_capitals"),
        F.regexp_count("body", F.lit(TRAILING_LINE)).cast("long").alias("n_trailing_lines"),
        F.regexp_count("body", F.lit(BULLET_LINE)).cast("long").alias("n_bullet_lines"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    counts = ["document", "n_words", "word_chars", "n_symbols", "n_letters", "n_capitals", "n_trailing_lines", "n_bullet_lines"]
    windows = counted.select(*counts,
                             F.size("lines").cast("long").alias("n_lines"),
                             (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                             gram_hashes(F.col("hashes"), REPEAT_WINDOW).alias("windows"))
    in_order, found, total = _repeat_words(F.col("windows"), F.col("ranked"), F.col("starts"))
    kept = [*counts, "n_lines", "n_dup_lines"]
    measured = (windows.select(*kept, in_order.alias("ranked"))
                .select(*kept, found.alias("starts"))
                .select(*kept, total.alias("n_repeat_words")))
    failures = _failures()
    bits = sum((F.when(failures[rule], F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES)),
               start=F.lit(0))
    return measured.withColumn("failed", bits)


def policy_bits(version: int = LATEST_POLICY) -> int:
    """The rule bits that reject a document under a policy version."""
    return sum(1 << RULES.index(rule) for rule in POLICIES[version])


def passes(version: int = LATEST_POLICY) -> Column:
    """True for ledger rows that the policy keeps."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(version))) == 0


def policy_ablation(ledger: DataFrame) -> DataFrame:
    """For every policy version and rule, how many documents that rule alone rejects.

    The ledger is reduced to its distinct bit patterns first; all policies are
    then applied to those few rows.
    """
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    cases = F.array(*[F.struct(F.lit(v).alias("policy"), F.lit(rule).alias("rule"), F.lit(policy_bits(v)).alias("mask"),
                               F.lit(1 << RULES.index(rule)).alias("bit")) for v, rules in POLICIES.items() for rule in rules])
    hit = F.col("failed").bitwiseAND(F.col("case.mask"))
    return (patterns.select("failed", "n", F.explode(cases).alias("case"))
            .groupBy(F.col("case.policy").alias("policy"), F.col("case.rule").alias("rule"))
            .agg(F.sum(F.when(hit == 0, F.col("n")).otherwise(0)).alias("n_kept"),
                 F.sum(F.when(hit.bitwiseAND(F.col("case.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(hit == F.col("case.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule")))
