"""How the sources of a corpus differ in the words they use, language by language.

Terms are runs of letters, A to Z lower-cased. Each task counts its own terms with
numpy before anything is shuffled: a term of up to eight bytes is one 64-bit word, one of
up to sixteen bytes two, and each length has a bucket of its own that is radix-sorted by
16-bit digits and run-counted. Longer terms are sorted as bytes, in buckets of similar
length. Sorting keeps the order of documents, so a run also tells in how many of them its
term occurs.

A language keeps the terms that enough of its documents hold. With V such terms, a term
that occurs n times among the N kept ones of a source has the share
``1 + floor(10**9 * (n + 1) / (N + V))``, and ``floor((p - q)**2 / q)`` tells how far a
share p is from a share q. All of it is integer arithmetic.

Null texts, languages and sources count as empty. Repeated rows are documents of their
own. A source without any kept term is compared like any other; a language without any
has divergence zero throughout. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.store import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200

# Terms sorted at once, and bytes of text taken apart at once.
HELD_TERMS = 4_000_000
SLICE_BYTES = 4 << 20
MAX_GROUPS = 60_000  # a group number is one 16-bit digit

# Letters and all bytes of non-ASCII characters belong to terms; the rest becomes zero.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[:ord("A")] = FOLDED[ord("Z") + 1:ord("a")] = FOLDED[ord("z") + 1:128] = 0
LEADING = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)  # masks of the first n bytes

Bucket = tuple[np.ndarray, np.ndarray, np.ndarray]  # packed terms, group numbers, document numbers

COUNTS = "lang string, source string, term binary, n long, n_docs long"


def _radix_order(order: np.ndarray | None, digit: np.ndarray) -> np.ndarray:
    """Refine an order by one more 16-bit digit; numpy sorts these by radix and keeps ties in order."""
    return np.argsort(digit, kind="stable") if order is None else order[np.argsort(digit[order], kind="stable")]


def split_terms(data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The terms of some texts that lie end to end, by length: size class, packed terms and text numbers."""
    folded = np.concatenate([FOLDED[data], np.zeros(16, np.uint8)])
    inside = folded != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[begins] = inside[begins]
    last[begins[begins > 0] - 1] = inside[begins[begins > 0] - 1]
    starts = np.flatnonzero(first)
    sizes = np.flatnonzero(last) + 1 - starts
    texts = np.repeat(np.arange(len(begins), dtype=np.uint32), np.diff(np.searchsorted(starts, np.append(begins, len(data)))))
    words = np.ndarray(len(folded) - 7, ">u8", folded.tobytes(), strides=(1,))
    classes = np.where(sizes > 16, 0, (sizes + 1) // 2)
    for digits in range(1, 9):
        at = np.flatnonzero(classes == digits)
        if len(at):
            packed = [words[starts[at]].astype(np.uint64) & LEADING[np.minimum(sizes[at], 8)]]
            if digits > 4:
                packed.append(words[starts[at] + 8].astype(np.uint64) & LEADING[sizes[at] - 8])
            yield digits, np.stack(packed, axis=1), texts[at]
    long = np.flatnonzero(classes == 0)
    widths = 1 << np.ceil(np.log2(sizes[long])).astype(int)
    for width in np.unique(widths).tolist():
        at = long[widths == width]
        windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([folded, np.zeros(width, np.uint8)]), width)[starts[at]]
        windows[np.arange(width) >= sizes[at][:, None]] = 0
        yield width, windows.view(f"S{width}"), texts[at]


def run_counts(size: int, terms: np.ndarray, groups: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct terms of each group as bytes, with how often and in how many texts they occur."""
    if size <= 8:
        order = None
        for digit in reversed(range(size)):
            order = _radix_order(order, (terms[:, digit // 4] >> np.uint64(48 - 16 * (digit % 4))).astype(np.uint16))
    else:
        order = np.argsort(terms[:, 0], kind="stable")
    order = _radix_order(order, groups)
    terms, groups, texts = terms[order], groups[order], texts[order]
    new = np.ones(len(order), bool)
    new[1:] = (groups[1:] != groups[:-1]) | (terms[1:] != terms[:-1]).any(axis=1)
    other_text = new.copy()
    other_text[1:] |= texts[1:] != texts[:-1]
    heads = np.flatnonzero(new)
    plain = terms[heads]
    if size <= 8:
        plain = plain.astype(">u8").view(f"S{8 * plain.shape[1]}")
    return (plain[:, 0], groups[heads], np.diff(np.append(heads, len(order))),
            np.add.reduceat(other_text, heads, dtype=np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts per language and source of one task, in parts of bounded size."""
    numbers: dict[tuple[str, str], int] = {}
    buckets: dict[int, list[Bucket]] = {}
    held = texts_seen = 0

    def counted() -> Iterator[pa.RecordBatch]:
        names = list(numbers)
        langs, sources = (pa.array([n[k] for n in names], pa.string()) for k in (0, 1))
        for size, parts in sorted(buckets.items()):
            terms, groups, n, n_docs = run_counts(size, *(np.concatenate(column) for column in zip(*parts)))
            for at in range(0, len(n), 100_000):
                part = slice(at, at + 100_000)
                own = pa.array(groups[part])
                yield pa.RecordBatch.from_arrays(
                    [langs.take(own), sources.take(own), pa.array(terms[part].tolist(), pa.binary()), pa.array(n[part]),
                     pa.array(n_docs[part])], ["lang", "source", "term", "n", "n_docs"])
        buckets.clear()
        numbers.clear()

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        texts = batch.column(2)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(langs):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            data = np.frombuffer(b"".join(texts.slice(at, stop - at).to_pylist()), np.uint8)
            begins = np.concatenate([[0], ends[at:stop - 1] - before]).astype(np.int64)
            own = np.array([numbers.setdefault(key, len(numbers)) for key in zip(langs[at:stop], sources[at:stop])], np.uint16)
            if len(data):
                filled = begins < len(data)  # empty texts at the end begin behind the last byte
                for size, terms, which in split_terms(data, begins[filled]):
                    buckets.setdefault(size, []).append((terms, own[filled][which], which + np.uint32(texts_seen)))
                    held += len(terms)
            texts_seen += stop - at
            at = stop
            if held > HELD_TERMS or len(numbers) > MAX_GROUPS - 10_000:
                yield from counted()
                held = texts_seen = 0
    yield from counted()


def kept_terms(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per language and term that enough documents hold: ``n`` and ``counts``, its occurrences by source."""
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                              for c, name in ((lang, "lang"), (source, "source"))],
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts = rows.mapInArrow(_count_terms, COUNTS)
    # Spread by term first, so that both aggregations find their rows where they are.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("n_docs") >= min_documents).select("lang", F.col("term").cast("string").alias("term"), "n", "counts"))


def shares(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * n / total)`` for n up to the total, exact for totals up to 9 * 10**15."""
    found, rest = np.zeros(np.broadcast(n, total).shape, np.int64), n
    for _ in range(3):  # three decimal digits at a time stay within 64 bits
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Sizes:
    """Per language its sources, the kept terms that each of them holds, and how many different ones there are."""

    def __init__(self, rows: list[tuple[str, str, int]], vocabulary: dict[str, int]):
        self.sources: dict[str, list[str]] = {}
        self.totals: dict[str, np.ndarray] = {}
        self.vocabulary = vocabulary
        for lang in {r[0] for r in rows}:
            own = sorted((source, n) for own_lang, source, n in rows if own_lang == lang)
            self.sources[lang] = [source for source, _ in own]
            self.totals[lang] = np.array([n for _, n in own], np.int64)


def _by_language(batches: Iterator[pa.RecordBatch], sizes: Sizes) -> Iterator[tuple[str, list[str], np.ndarray, np.ndarray]]:
    """Blocks of terms of one language as (lang, terms, their counts in the language, their counts by source)."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = pa.array(np.flatnonzero(langs.indices.to_numpy() == code))
            names = pa.array(sizes.sources[lang])
            block = max(1, 1_000_000 // len(names))
            for at in range(0, len(own), block):
                rows = batch.take(own.slice(at, block))
                counts = rows.column(3)
                held = np.zeros((rows.num_rows, len(names)), np.int64)
                sources = pc.index_in(counts.flatten().field(0), names).to_numpy()
                held[pc.list_parent_indices(counts).to_numpy(), sources] = counts.flatten().field(1).to_numpy()
                yield lang, rows.column(1).to_pylist(), rows.column(2).to_numpy(), held


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _between_sources(sizes: Sizes) -> Task:
    """Partial sums of the distances between all sources of a language, over the terms of one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, _, _, held in _by_language(batches, sizes):
            p = shares(held + 1, sizes.totals[lang] + sizes.vocabulary[lang])
            total = sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
            for other in range(p.shape[1]):
                total[:, other] += _distance(p, p[:, other:other + 1]).sum(axis=0)
        for lang, total in sums.items():
            names = pa.array(sizes.sources[lang])
            a, b = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)),
                                              pa.array(total[a, b])], ["lang", "source", "item", "value"])

    return run


def _typical_terms(sizes: Sizes) -> Task:
    """Terms that a source uses more than its language does, with their distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, terms, n, held in _by_language(batches, sizes):
            vocabulary, totals = sizes.vocabulary[lang], sizes.totals[lang]
            p = shares(held + 1, totals + vocabulary)
            q = shares(n + 1, int(totals.sum()) + vocabulary)[:, None]
            row, source = np.nonzero((held > 0) & (p > q))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(row), pa.string()), pa.array(sizes.sources[lang], pa.string()).take(pa.array(source)),
                 pa.array(terms, pa.string()).take(pa.array(row)), pa.array(_distance(p, q)[row, source])],
                ["lang", "source", "item", "value"])

    return run


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from every other one, and by which terms it stands out.

    Rows with ``part`` "pair" have another source as ``item``, rows with "term" one of the
    ``top`` terms that the source uses more than its language does. ``rank`` orders the
    items of a part by falling ``value``, equal ones by their text.
    """
    terms = stored(kept_terms(documents, text, lang, source, min_documents), "kept-terms")
    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                                for c, name in ((lang, "lang"), (source, "source"))]).distinct()
    found = terms.select("lang", F.explode("counts").alias("count")).groupBy("lang", F.col("count.source").alias("source")).agg(
        F.sum("count.n").alias("total"))
    groups = stored(groups.join(found, ["lang", "source"], "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")), "sources")
    # One row for each source of a language; the result has one for each pair of them.
    sizes = Sizes([tuple(r) for r in groups.collect()], dict(map(tuple, terms.groupBy("lang").count().collect())))
    schema = "lang string, source string, item string, value long"
    sums = terms.mapInArrow(_between_sources(sizes), schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    typical = terms.mapInArrow(_typical_terms(sizes), schema).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).where(F.col("rank") <= top))
