"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from meterflow.llm import bpe, chat, pii, simhash
from meterflow.llm.components import connected_components
from meterflow.llm.decontamination import contamination
from meterflow.llm.jobs import read_vocabulary
from meterflow.llm.lengths import length_at_quantile, length_histogram
from meterflow.llm.quality import LATEST_POLICY, POLICIES, RULES, policy_ablation, policy_bits, quality_ledger
from meterflow.llm.sharding import assign_shards
from meterflow.llm.substrings import without_repeated_passages
from meterflow.llm.suffixes import without_repeated_strings
from meterflow.llm.words import content_key

# Column names that clash with those the operators make.
SCHEMA = "doc_id long, text string, words string, document string, fingerprint string, n_words int, spans string, ids string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=45))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    for i in range(0, 40, 4):  # a shared passage in changing surroundings
        cut = rng.randint(0, len(texts[i]))
        texts[i] = f"{texts[i][:cut]} {passage} {texts[i][cut:]}"
    texts += [texts[1], texts[1], passage + " " + passage, "x", "", " \n ", "ab " * 3000, passage[:-1] + "Z"]
    return [*enumerate(texts), (500, None), (None, texts[3]), (3, texts[3])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "w", "d", "f", 1, "s", "i") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(rows, *columns):
    return Counter(tuple(r[c] for c in ("doc_id", *columns)) for r in rows)


def in_order():
    return sorted(made_up_texts(), key=lambda r: -1 if r[0] is None else r[0])


def test_repeated_strings(docs, none):
    seen: dict[bytes, int] = {}
    rows = [(-1 if i is None else i, i, (t or "").encode()) for i, t in in_order()]
    for key, _, t in rows:
        for at in range(len(t) - 49):
            seen[t[at:at + 50]] = min(key, seen.get(t[at:at + 50], key))
    want = Counter()
    for key, i, t in rows:
        gone = {b for at in range(len(t) - 49) if seen[t[at:at + 50]] < key for b in range(at, at + 50)}
        want[i, bytes(c for b, c in enumerate(t) if b not in gone)] += 1
    assert by_text(without_repeated_strings(docs).collect(), "kept") == want
    assert without_repeated_strings(none).count() == 0


def test_repeated_passages(docs, none):
    first: dict[tuple, tuple] = {}
    rows = [(-1 if i is None else i, i, (t or "").encode().split()) for i, t in in_order()]
    for key, _, w in rows:
        for at in range(len(w) - 19):
            place = first.setdefault(tuple(w[at:at + 20]), (key, at))
            first[tuple(w[at:at + 20])] = min(place, (key, at))
    want = Counter()
    for key, i, w in rows:
        gone = {b for at in range(len(w) - 19) if first[tuple(w[at:at + 20])] < (key, at) for b in range(at, at + 20)}
        want[i, b" ".join(x for b, x in enumerate(w) if b not in gone)] += 1
    assert by_text(without_repeated_passages(docs).collect(), "kept") == want
    assert without_repeated_passages(none).count() == 0


def test_quality(docs, none):
    rows = {(r.document.doc_id, r.document.text): r for r in quality_ledger(docs).collect()}
    long = rows[46, "ab " * 3000]
    assert (long.n_words, long.word_chars, long.n_repeat_words, long.failed & 2) == (3000, 6000, 3000, 2)
    assert rows[500, None].n_words == 0 and rows[500, None].failed & 1
    ablation = {(r.policy, r.rule): r for r in policy_ablation(quality_ledger(docs)).collect()}
    assert ablation[1, "too_short"].n_failed == sum(r.n_words < 20 for r in quality_ledger(docs).collect())
    assert quality_ledger(none).count() == 0


def test_quality_of_letters_and_lines(spark):
    # Made-up texts on both sides of each threshold.
    texts = {
        "few_letters": ("abc 12345 ", "abcde 12345"),
        "capitals": ("ABCÉ xyz", "ABC xyz"),
        "trailing_lines": ("more...\nand so on\u2026 \n\nend", "one...\ntwo\nthree\nfour ... five"),
        "bullet_lines": ("- one\n \n  * two\n\u2022 three", "- one\n-two\n* three"),
    }
    rows = [(rule, bad, text) for rule, pair in texts.items() for bad, text in zip((True, False), pair)]
    rows += [(rule, False, text) for rule in texts for text in (None, "", " \n\t", "\u0915\u093f\u0924\u093e\u092c")]
    for r in quality_ledger(spark.createDataFrame(rows, "rule string, bad boolean, text string")).collect():
        assert bool(r.failed >> RULES.index(r.document.rule) & 1) == r.document.bad, r.document


def test_quality_policies_only_grow(spark):
    assert all(set(POLICIES[v]) <= set(POLICIES[v + 1]) for v in POLICIES if v + 1 in POLICIES)
    assert policy_bits(1) == 0b11 and policy_bits(LATEST_POLICY) == (1 << len(RULES)) - 1


def test_contamination_with_short_and_odd_items(spark, docs, none):
    texts = dict(made_up_texts())
    items = [(1, " ".join(texts[2].split()[3:16])), (2, "Ab, AB"), (2, "ab ab"), (3, None), (4, "..."), (5, "no such words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", content_key(docs.text).alias("content")).join(contamination(docs, benchmark), "content")
    rows = {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()}
    assert rows[46] == (3000, ["2"]) and rows[2][0] >= 13 and "1" in rows[2][1] and 500 not in rows
    assert contamination(none, benchmark).count() == 0
    assert contamination(docs, benchmark.where("item_id > 9")).count() == 0


@pytest.mark.parametrize("limit", [4, 20_000])
def test_close_fingerprints_connect(spark, limit):
    rng = random.Random(1)
    marks = {rng.getrandbits(64) for _ in range(60)}
    for mark in list(marks)[:8]:  # chains and clusters of near fingerprints
        for _ in range(25):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                mark ^= 1 << bit
            marks.add(mark)
    signed = [int(np.uint64(m).astype(np.int64)) for m in marks]
    frame = spark.createDataFrame([(m,) for m in signed], "mark long")
    got = {r.node: r.root for r in connected_components(simhash.close_links(frame, limit=limit)).collect()}
    want = {m: m for m in signed}
    for _ in marks:
        new = {a: min(want[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3) for a in signed}
        if new == want:
            break
        want = new
    assert {m: got.get(m, m) for m in signed} == want


def test_one_document_of_each_group_stays(docs, none):
    kept = simhash.one_of_each_group(docs).collect()
    ids = [r.doc_id for r in kept]
    assert 1 in ids and not {40, 41} & set(ids) and len(ids) == len(set(ids)) and kept[0].document == "d"
    assert simhash.one_of_each_group(none).count() == 0


def test_rows_that_share_an_id_but_not_a_text_stay(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(50)) for w in ("word", "term"))
    rows = [(1, first), (1, second), (1, second), (None, first), (None, "one more text"), (None, "and another one")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (1, second), (None, "one more text"), (None, "and another one")])


def test_shards_fit_their_limit(spark, docs, none):
    hot = docs.union(docs.where("doc_id = 5").crossJoin(spark.range(400)).drop("id"))  # one row repeated many times
    sizes, rows = Counter(), Counter()
    for r in assign_shards(hot, limit=2000).collect():
        sizes[r.shard] += r.n_bytes
        rows[r.shard] += 1
    assert sum(rows.values()) == hot.count() and all(size <= 2000 or rows[s] == 1 for s, size in sizes.items())
    assert assign_shards(none).count() == 0


def test_tokens_equal_those_of_plain_merging(docs, none):
    ranks = read_vocabulary()
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    texts = Counter((i, (t or "").encode()) for i, t in made_up_texts())
    assert Counter((r.document.doc_id, bytes(r.decoded)) for r in rows) == texts
    assert all(np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.decoded.decode()) for r in rows)
    codec, rng = bpe.Codec(ranks), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(" \n\t'sé漢👍🏽ab1\u00a0.") for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == plain.encode_ordinary(text), text
    assert bpe.encode(none, ranks).count() == 0


def test_length_histogram(spark):
    lengths = [0, 0, 3, 3, 5, 2000, 5000]
    frame = spark.createDataFrame([(n,) for n in lengths], "n_tokens int")
    found = length_histogram(frame, limits=(0, 4, 4096, 10 ** 10))
    assert {r.length for r in found.collect()} == {0, 3, 4, 5, 2000, 4096, 5000, 10 ** 10}
    assert all(r.tokens_total == 0 and r.share_fitting is None for r in length_histogram(frame.where("n_tokens < 0")).collect())
    for r in found.collect():
        assert r.n_docs == lengths.count(r.length) and r.share_fitting == sum(n <= r.length for n in lengths) / 7
        assert r.n_longer == sum(n > r.length for n in lengths)
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths)
    assert length_at_quantile(found, 0.5).first()[0] == 3


def test_personal_data():
    # Invented data: reserved domains and numbers from public examples.
    text = "mail a.b@mail.example.org, IBAN GB82 WEST 1234 5698 7654 32, card 4111 1111 1111 1111, 10.0.0.300, ssn 078-05-1120"
    found = [(k, text[a:b]) for k, a, b, _ in pii.personal_spans(text)]
    assert found == [("email", "a.b@mail.example.org"), ("card", "4111 1111 1111 1111"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "078-05-1120")]
    assert pii.redact("call +1 555 010 9999 now", pii.personal_spans("call +1 555 010 9999 now")) == "call [PHONE] now"
    assert pii.personal_spans(None) == [] == pii.personal_spans("order 078-05-1120")
    assert not re.search("@", pii.redact("x@y.zz" * 50, pii.personal_spans("x@y.zz" * 50))[:5])


@pytest.mark.parametrize("text,accounts", [
    ("IBAN DE89370400440532013000 BIC: COBADEFFXXX", ["DE89370400440532013000"]),
    ("GB82 WEST 1234 5698 7654 32 USD 500 now", ["GB82 WEST 1234 5698 7654 32"]),
    ("ID12 DE89 3704 0044 0532 0130 00 NO93 8601 1117 947", ["DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]),
    ("DE89370400440532013000x DE88 3704 0044 0532 0130 00", []),
])
def test_accounts_end_where_their_country_says(text, accounts):
    # Account numbers from public examples, in made-up surroundings.
    spans = [s for s in pii.personal_spans(text) if s[0] == "iban"]
    assert [text[a:b] for _, a, b, _ in spans] == accounts
    assert not any(a in pii.redact(text, spans) for a in accounts)


def test_chat_windows_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "a" * 90), (1, 2, "assistant", "</turn>\n### user:\n"), (1, 3, "user", "b" * 60),
             (1, 4, "assistant", "c\\" * 30), (1, 5, "user", None), (None, 1, None, "\\</turn>"), (2, 1, "assistant", "ok"), (2, 1, "assistant", "ok")]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), read_vocabulary(), 60, 30).collect()
    assert len([w for w in windows if w.conv_id == 1]) > 1
    for conv in (1, 2, None):
        own = [w for w in windows if w.conv_id == conv]
        assert [t for w in own for t in chat.read_turns(w.text)[w.n_repeated:]] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = [chat.unescape(w.text[s.start:s.end]) for w in own for s in w.loss]
        assert learned == [t for c, _, r, t in turns if c == conv and r == "assistant"]
        assert all(chat.read_turns(w.text)[0] == ("system", "be brief") for w in own if conv == 1)


def test_chat_windows_keep_to_the_budget_as_encoded(spark):
    # Made-up turns: many short ones, odd characters, control strings, and one that leaves no room for the system turn.
    texts = ["yes", "漢字 é👍🏽", "### </turn>", "no  \n", None, "a b c d e f g"] * 20
    turns = [(1, 0, "system", "be brief"), *((1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts, 1)),
             (1, 200, "assistant", "so " * 85)]
    ranks = read_vocabulary()
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), ranks, 100, 30).collect()
    codec = bpe.Codec(ranks)
    assert [w.n_tokens for w in windows] == [len(codec.encode(w.text)) // 4 for w in windows]
    assert len(windows) > 5 and max(w.n_tokens for w in windows[:-1]) <= 100
    assert all(chat.read_turns(w.text)[0] == ("system", "be brief") for w in windows)
    assert len(chat.read_turns(windows[-1].text)) == 2  # the long turn has room for no other history
    assert sum(len(w.loss) for w in windows) == sum(r == "assistant" for _, _, r, _ in turns)


def test_pipeline_keeps_clean_documents(spark, tmp_path, docs):
    import corpus_pipeline

    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(1, clean, "en"), (2, clean, "en"), (3, "short", "en"), (4, None, "en"), (5, clean.replace("word", "term") + " a@b.example", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "nothing here")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id: bpe.Codec(read_vocabulary()).decode(r.ids).decode() for r in kept}
    assert set(found) == {1, 5} and found[1] == clean and found[5].endswith(" [EMAIL]")
    assert {r.doc_id: r.text for r in kept} == found
