"""Source divergence, mixtures and runs against brute force on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterflow.llm.divergence import shares, source_divergence
from meterflow.llm.jobs import run_digests, weights_in_turn
from meterflow.llm.mixture import apportion, capped_targets, mix_sources
from meterflow.llm.periodicity import periodic_runs, runs_of

# More columns than needed, with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, size int, document string, runs string, target int"


def rows_of(texts):
    return [(i, t, lang, source, "t", 1, 2, "d", "r", 3) for i, t, lang, source in texts]


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcXYZéß漢") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40]))) for _ in range(60)]
    rows = [(i, rng.choice(" ,.1\n@").join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de"]), rng.choice("abcd"))
            for i in range(80)]
    rows += [(100, None, "en", "a"), (101, "", "fr", None), (102, "only here", None, "a"), (103, "-- 12 --", "en", "empty"),
             (7, rows[7][1], "en", "a"), (7, rows[7][1], "en", "a"), (104, "é" * 5000 + " " + "word " * 3000, "de", "b")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_of(made_up_rows()), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_divergence_equals_plain_counting(docs, none):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in made_up_rows():
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in terms]
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    want = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]
        own = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        whole = {t: sum(own[s][t] for s in sources) for t in kept}

        def share(held, term):
            return 1 + 10 ** 9 * (held[term] + 1) // (sum(held.values()) + len(kept))

        def far(p, q):
            return (p - q) ** 2 // q

        for s in sources:
            pairs = [(o, sum(far(share(own[s], t), share(own[o], t)) for t in kept)) for o in sources if o != s]
            terms = [(t, far(share(own[s], t), share(whole, t))) for t in kept if own[s][t] and share(own[s], t) > share(whole, t)]
            for part, found, top in (("pair", pairs, None), ("term", terms, 15)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                want |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found[:top], 1)}
    got = source_divergence(docs, top=15).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert source_divergence(none).count() == 0


def test_shares_are_exact_for_large_counts():
    n, total = np.array([1, 7 * 10 ** 12, 8_999_999_999_999_999]), 9 * 10 ** 15
    assert shares(n, total).tolist() == [1 + 10 ** 9 * int(x) // total for x in n]


def brute_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q) and not any(
                    all(words[i] == words[i + p] for i in range(start, end + q - p)) for p in range(1, q)):
                found.append((start, end - start + q, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts():
    rng = random.Random(2)
    texts = [None, "", "a", "a a a a a", "a a a a a a", "a b " * 4, "x " * 5000, " ".join(f"w{i}" for i in range(50)) + " end" * 7]
    for _ in range(150):
        words = []
        while len(words) < 60:
            block = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 6))
            words += (block * rng.randint(1, 7))[:rng.randint(1, 40)]
        texts.append(rng.choice(["  ", "\n", " "]).join(words))
    return texts


def test_runs_of_random_words():
    rng = random.Random(9)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 40))]
        assert sorted(runs_of(words), key=lambda r: (r[0], r[2])) == brute_runs(words), words


def test_runs_and_digests_equal_brute_force(spark, none):
    texts = periodic_texts()
    frame = spark.createDataFrame(rows_of([(i, t, "l", "s") for i, t in enumerate(texts)]), SCHEMA).repartition(3)
    found = {r.document.doc_id: r for r in periodic_runs(frame).collect()}
    digests = {r.doc_id: r for r in run_digests(frame).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 5000, 1)] if i == 6 else brute_runs(words)
        gone = {at for s, n, q in runs for at in range(s + q, s + n)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].collapsed == kept and found[i].n_words == len(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        own = digests[i]
        assert (own.n_runs, own.start, own.length, own.period) == (len(runs), *longest)
        assert own.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert own.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert own.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert run_digests(none).count() == 0


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(4)
    for _ in range(50):
        votes, limits = rng.integers(0, 1000, 8).astype(float), rng.integers(0, 40, 8)
        seats = int(rng.integers(0, 150))
        want = np.zeros(8, int)
        for _ in range(min(seats, limits.sum()) if votes.sum() else 0):
            quotients = np.where(want < limits, votes / (2 * want + 1), -1)
            want[int(np.argmax(quotients))] += 1
        got = apportion(votes, seats, limits)
        assert got.sum() == want.sum() and (got <= limits).all()
        if (votes[limits > 0] > 0).all():
            assert got.tolist() == want.tolist()


def test_targets_stop_at_their_limits():
    found = capped_targets(np.array([5.0, 2, 1, 5]), np.array([20.0, 200, 200, 0]), 110)
    assert found.tolist() == [20, 60, 30, 0]


def test_mixture_meets_its_targets(spark, docs, none):
    rng = random.Random(3)
    texts = [(i, " ".join("w" * rng.randint(0, 400)), "en", rng.choice("aaaaaabc")) for i in range(4000)]
    texts += [(5000, None, "en", None), (5001, "a b c", "en", None), (5002, "x " * 100_000, "en", "b"), texts[1]]
    frame = spark.createDataFrame(rows_of(texts), SCHEMA)
    rows = mix_sources(frame, weights_in_turn).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((i, len((t or "").split())) for i, t, _, _ in texts)
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken, sources = Counter(), {i: s for i, _, _, s in texts}
    for r in rows:
        taken[sources[r.doc_id]] += r.taken
    targets = {sources[r.doc_id]: r.target for r in rows}
    sizes = {sources[r.doc_id]: r.source_size for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - t) <= max(3, 0.01 * t) and t <= 2 * sizes[s] for s, t in targets.items())
    assert sorted(map(tuple, mix_sources(frame.repartition(7), weights_in_turn).collect())) == sorted(map(tuple, rows))
    assert mix_sources(docs, weights_in_turn).count() == docs.count() and mix_sources(none, weights_in_turn).count() == 0
