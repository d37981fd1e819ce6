"""Whole jobs, digests included, against brute force over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import jobs
from meterflow.llm.suffixes import without_repeated_strings


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_documents():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeXYé漢") for _ in range(rng.randint(1, 6))) for _ in range(120)]
    texts = [rng.choice([" ", "  ", "\n", ", "]).join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(120)]
    for i in range(0, 60, 3):
        texts[i + 60] = texts[i] + rng.choice(["", " end", "\n" + texts[i], " # $ %"])
    # Invented personal data: reserved domains, documentation addresses and numbers from public examples.
    texts += [f"{texts[1]} write to a.b@mail.example or 192.0.2.7, 192.0.2.999 {'0' * 5000}.0.0.1", "4111 1111 1111 1111, +1 (555) 010-9999; 4111 1111 1111 1112",
              "@@ a@b.c@d.e.f 1.2.3.4.5.6.7.8 +12 +123456789012345678", "", " \n", "same word " * 40, "漢" * 3000]
    return [*enumerate(texts), (900, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = made_up_documents()
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(i, " ".join(re.split(r"\W+", docs[i][1])[2:2 + n])) for i, n in [(4, 10), (7, 14), (10, 3), (13, 25)]] + [(99, None), (98, "..")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), items


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_benchmark_leaks(spark, folder):
    path, items = folder
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        words = re.findall(pattern, lower(text))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).add(str(item))
    found = {r.doc_id: r for r in jobs.benchmark_leaks(spark, path).collect()}
    for doc_id, text in made_up_documents():
        words, hit, names = re.findall(pattern, lower(text)), set(), set()
        for at in range(len(words)):
            for size in range(1, 11):
                own = windows.get(tuple(words[at:at + size])) if at + size <= len(words) else None
                if own:
                    hit.update(range(at, at + size))
                    names |= own
        r = found.pop(doc_id)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(names), sha(",".join(sorted(names))), bool(hit))
    assert not found


def test_near_duplicate_groups(spark, folder):
    marks = {}
    for doc_id, text in made_up_documents():
        words = lower(text).encode().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        marks[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    groups = {i: i for i in marks}
    for _ in marks:
        groups = {i: min(groups[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_groups(spark, folder[0]).collect()}
    assert got == {i: (f"{m:016x}", groups[i]) for i, m in marks.items()}


def test_quality_verdicts(spark, folder):
    found = {r.doc_id: r for r in jobs.quality_verdicts(spark, folder[0]).collect()}
    for doc_id, text in made_up_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        r, n = found.pop(doc_id), len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (n < 20 or 100 * len(repeated) > 30 * n) and not (r.kept and r.base_failed)
    assert not found


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, folder):
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p.lstrip("0")[:4] or 0) <= 255 for p in t.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 16 <= len(d) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 8 <= len(d) <= 15)}
    found = {r.doc_id: r for r in jobs.personal_data(spark, folder[0]).collect()}
    for doc_id, text in made_up_documents():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if holds(m[0], re.sub("[^0-9]", "", m[0]))]
                 for kind, (pattern, holds) in rules.items()}
        r = found.pop(doc_id)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(s) for s in spans.values()]
        base = ",".join(s for own in spans.values() for s in own)
        assert r.base_sha256 == sha(base) and all(s in r.spans.split(",") for s in base.split(",") if s)
    assert not found


def test_rule_effects_add_up(spark, folder):
    for r in jobs.rule_effects(spark, folder[0]).collect():
        assert r.n_kept + r.n_failed <= len(made_up_documents()) and r.n_only_this_rule <= r.n_failed


def test_different_texts_around_one_string_stay(spark):
    # So many that hashes of 32 bits would take some of them for equal.
    texts = spark.range(400_000).select(F.col("id").alias("doc_id"), F.concat(
        F.md5(F.col("id").cast("string")), F.lit("A COMMON STRING!"), F.md5((-F.col("id") - 1).cast("string"))).alias("text"))
    assert without_repeated_strings(texts).where("n_removed > 0").count() == 0


def test_pipeline_with_odd_tables(spark, tmp_path):
    rng = random.Random(1)
    clean = " ".join(f"word{i}" for i in range(60))
    long = " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(400_000)) + " " + "0" * 5000 + ".0.0.1"
    rows = [(1, clean, 5, "x", "y"), (2, clean, 5, "x", "y"), (2, clean, 5, "x", "y"), (3, None, None, None, None), (4, long, 1, "x", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string, document string")
    items = spark.createDataFrame([(1, "nothing here")], "item_id long, text string")
    for name, docs in (("full", frame), ("none", frame.limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        items.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        found.write.parquet(f"{tmp_path}/{name}/out")
        assert sorted(found.columns) == ["doc_id", "document", "ids", "n_tokens", "text"]
        assert {r.doc_id for r in found.collect()} == ({1, 4} if name == "full" else set())
