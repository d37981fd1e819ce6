"""Passages that repeat across a corpus, found through anchors instead of all windows.

A passage of ``length`` symbols (bytes or words) contains ``length - gram + 1`` grams.
The one with the smallest hash is its anchor; equal passages have equal anchors at
the same place. So it is enough to send one small row per anchor through a shuffle,
a fraction of all positions, and every pair of equal passages still meets.

1. Each task hashes its texts, picks anchors and compares them with each other. An
   occurrence whose whole surroundings (all passages that the anchor can stand for)
   exist earlier in the same task is decided there and leaves the competition, so a
   passage that fills the corpus adds one row per task and place, not one per document.
2. The rest meets by anchor hash. Equal surroundings are decided at once.
3. Only where one anchor has differing surroundings are texts compared: the few bytes
   or words around it are sent to the block of their anchor, and a resolver finds what
   they share.

Rows are told apart by their id and a hash of the text. Null ids count as the smallest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.store import stored

# Symbols hashed in one go, small enough for the processor's cache, and anchors compared within one task at a time.
SLICE = 1 << 17
COMPARED = 2_000_000

# Snippets that a resolver gets at once, unless one anchor has more; small blocks stay in the cache too.
BLOCK = 4_000

# Hashes of 96 bits stand for the surroundings of an anchor, enough to tell them apart even if a whole corpus shares one anchor.
ROWS = "key int, context long, context2 int, doc long, tag int, start int, end int"
MARKS = "doc long, tag int, start int, end int"
NAMES = [part.split()[0] for part in ROWS.split(", ")]
PLACE = [part.split()[0] for part in MARKS.split(", ")]
BASE, BASE2 = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


@dataclass(frozen=True)
class Passage:
    """What counts as a repeat: ``length`` symbols; ``words`` or bytes; whether a text may repeat itself."""

    length: int
    gram: int
    words: bool
    within_text: bool

    @property
    def before(self) -> int:
        """Symbols before an anchor that a passage around it can reach."""
        return self.length - self.gram


class WordHashes(dict):
    """64-bit hashes of words, remembered while a task runs."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word) | 1  # zero stands between texts
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_hashes(symbols: np.ndarray, size: int, base: int = BASE) -> np.ndarray:
    """A hash of every run of ``size`` symbols, by doubling."""
    runs, length, factor = symbols, 1, base
    out, done = None, 0
    while True:
        if size & length:
            if out is None:
                out, done = runs, length
            else:
                n = len(symbols) - done - length + 1
                out, done = out[:n] * np.uint64(factor) + runs[done:done + n], done + length
        if 2 * length > size:
            return _mixed(out)
        runs = runs[:-length] * np.uint64(factor) + runs[length:]
        length, factor = 2 * length, factor * factor % (1 << 64)


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:size - width], values[width - size:]) if size < width else values


def _anchors(symbols: np.ndarray, passage: Passage) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Positions and hashes of the anchors, and two hashes of their surroundings; zeros stand between texts, ``length`` of them at both ends."""
    width = passage.before + 1
    grams = gram_hashes(symbols, passage.gram)
    gaps = np.concatenate([[0], np.cumsum(symbols == 0)])
    grams[gaps[passage.gram:] > gaps[:-passage.gram]] = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = _sliding(grams, width, np.minimum)
    # A gram is an anchor if it is the smallest of some passage that it is part of.
    chosen = _sliding(least, width, np.maximum) == grams[passage.before:len(grams) - passage.before]
    at = np.nonzero(chosen)[0] + passage.before
    at = at[grams[at] != np.uint64(0xFFFFFFFFFFFFFFFF)]
    first, second = (gram_hashes(symbols, passage.length + passage.before, base)[at - passage.before] for base in (BASE, BASE2))
    return at, grams[at].astype(np.uint32).view(np.int32), [first.view(np.int64), second.astype(np.uint32).view(np.int32)]


def split_symbols(text: bytes, passage: Passage, hashes: WordHashes) -> np.ndarray:
    if passage.words:
        return np.array([hashes[w] for w in text.split()], np.uint64)
    return _mixed(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(BASE))


def _decided(rows: dict[str, np.ndarray], passage: Passage) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by anchor, surroundings and place, and tell which have an earlier equal."""
    order = np.lexsort((rows["start"], rows["doc"], rows["context2"], rows["context"], rows["key"]))
    doc, start = rows["doc"][order], rows["start"][order]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([np.diff(rows[n][order]) != 0 for n in ("key", "context", "context2")])
    first = np.nonzero(new)[0][np.cumsum(new) - 1] if len(order) else order
    later = doc > doc[first]
    if passage.within_text:
        later |= (doc == doc[first]) & (start > start[first])
    return order, later


def _batch(columns: dict[str, np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[n]) for n in names], names)


def _find(passage: Passage) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    gap = np.zeros(passage.length, np.uint64)

    def compare(parts: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = {n: np.concatenate([p[n] for p in parts]) for n in NAMES}
        size = rows.pop("size") if "size" in rows else np.concatenate([p["size"] for p in parts])
        order, later = _decided(rows, passage)
        rows = {n: v[order] for n, v in rows.items()}
        size = size[order]
        # Decided rows carry the span instead of a position, and travel by document.
        rows["end"] = np.where(later, np.minimum(rows["start"] + passage.length, size), -1).astype(np.int32)
        rows["start"] = np.where(later, np.maximum(rows["start"] - passage.before, 0), rows["start"]).astype(np.int32)
        rows["key"] = np.where(later, _mixed(rows["doc"].view(np.uint64)).astype(np.uint32).view(np.int32), rows["key"])
        rows["context"], rows["context2"] = (np.where(later, 0, rows[n]).astype(rows[n].dtype) for n in ("context", "context2"))
        for at in range(0, len(size), 200_000):
            yield _batch({n: v[at:at + 200_000] for n, v in rows.items()}, NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, parts, found = WordHashes(), [], 0
        texts: list[tuple[int, int, np.ndarray]] = []
        held = 0

        def hashed() -> dict[str, np.ndarray]:
            sizes = np.array([len(t[2]) for t in texts])
            symbols = np.concatenate([gap, *(x for t in texts for x in (t[2], gap))])
            begins = passage.length + np.concatenate([[0], np.cumsum(sizes + passage.length)[:-1]])
            at, key, (context, context2) = _anchors(symbols, passage)
            own = np.searchsorted(begins, at, side="right") - 1
            return {"key": key, "context": context, "context2": context2, "doc": np.array([t[0] for t in texts])[own],
                    "tag": np.array([t[1] for t in texts], np.int32)[own], "start": (at - begins[own]).astype(np.int32),
                    "end": np.zeros(len(at), np.int32), "size": sizes[own]}

        for batch in batches:
            for doc, tag, text in zip(*(c.to_pylist() for c in batch.columns)):
                symbols = split_symbols(text or b"", passage, hashes)
                if len(symbols) < passage.length:
                    continue
                texts.append((doc, tag, symbols))
                held += len(symbols)
                if held > SLICE:
                    parts.append(hashed())
                    texts, held, found = [], 0, found + len(parts[-1]["key"])
                if found > COMPARED:
                    yield from compare(parts)
                    parts, found = [], 0
            if len(hashes) > 1_000_000:
                hashes.clear()
        if texts:
            parts.append(hashed())
        if parts:
            yield from compare(parts)

    return run


def _meet(passage: Passage) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Decide anchors that met by hash: spans, or an end of -1 where texts must be compared."""
    names = PLACE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            rows = {n: c.to_numpy() for n, c in zip(NAMES, batch.columns)}
            ready = rows["end"] >= 0
            if ready.any():
                yield _batch({n: rows[n][ready] for n in names}, names)
            parts.append({n: v[~ready] for n, v in rows.items()})
        if not parts:
            return
        rows = {n: np.concatenate([p[n] for p in parts]) for n in NAMES}
        order, later = _decided(rows, passage)
        rows = {n: v[order] for n, v in rows.items()}
        spans = {n: rows[n][later] for n in names}
        # The end may pass that of the text; whoever applies a span cuts it there.
        spans["end"] = spans["start"] + np.int32(passage.length)
        spans["start"] = np.maximum(spans["start"] - np.int32(passage.before), 0)
        yield _batch(spans, names)
        rows = {n: v[~later] for n, v in rows.items()}
        key, doc = rows["key"], rows["doc"]
        if not len(key):
            return
        begins = np.nonzero(np.concatenate([[True], key[1:] != key[:-1]]))[0]
        sizes = np.diff(np.append(begins, len(key)))
        several = sizes > 1 if passage.within_text else np.minimum.reduceat(doc, begins) < np.maximum.reduceat(doc, begins)
        asked = np.repeat(several, sizes)
        yield _batch({n: rows[n][asked] for n in names}, names)

    return run


def _cut_out(passage: Passage) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the surroundings of each place asked for, by the hash of their anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs, tags, starts, anchors, snippets = [], [], [], [], [], []
            for doc, tag, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                symbols = text.split() if passage.words else text
                for at in sorted(set(places)):
                    start = max(0, at - passage.before)
                    snippet, anchor = symbols[start:at + passage.length], symbols[at:at + passage.gram]
                    if passage.words:
                        snippet, anchor = b" ".join(snippet), b" ".join(anchor)
                    keys.append(xxhash.xxh3_64_intdigest(anchor))
                    docs.append(doc)
                    tags.append(tag)
                    starts.append(start)
                    anchors.append(at - start)
                    snippets.append(snippet)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(docs, pa.int64()), pa.array(tags, pa.int32()),
                 pa.array(starts, pa.int32()), pa.array(anchors, pa.int32()), pa.array(snippets, pa.binary())],
                ["key", "doc", "tag", "start", "anchor", "snippet"])

    return run


# From key, document, start and anchor of some snippets, and their texts, to the spans found: row, first and last + 1.
Resolver = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _resolve(resolver: Resolver) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hand blocks of snippets to the resolver; all snippets of an anchor are in one block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            doc, tag, start = (table[n].to_numpy() for n in ("doc", "tag", "start"))
            which, first, last = resolver(table["key"].to_numpy(), doc, start, table["anchor"].to_numpy(),
                                          table["snippet"].to_pylist())
            return _batch({"doc": doc[which], "tag": tag[which], "start": (start[which] + first).astype(np.int32),
                           "end": (start[which] + last).astype(np.int32)}, PLACE)

        held, rows = [], 0
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            held.append(batch)
            rows += batch.num_rows
            if rows > BLOCK:  # sorted by key: everything before the last key is complete
                table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                keys = table.column(0).to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield block([table.slice(0, cut)])
                held, rows = [table.slice(cut)], table.num_rows - cut
        if rows:
            yield block(held)

    return run


def keyed_texts(documents: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``doc`` and ``tag`` tell rows apart, ``text`` holds the bytes; null texts are empty."""
    return documents.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc"),
                            F.hash(text).alias("tag"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))


def repeated_spans(documents: DataFrame, passage: Passage, resolver: Resolver, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Spans (``doc``, ``tag``, ``start``, ``end``) covered by passages that exist earlier; ends may pass the text's."""
    texts = keyed_texts(documents, text, doc_id)
    met = texts.mapInArrow(_find(passage), ROWS).repartition("key").mapInArrow(_meet(passage), MARKS)
    marks = stored(met, "anchors")
    asked = marks.where("end < 0").groupBy("doc", "tag").agg(F.collect_list("start").alias("places"))
    snippets = texts.join(asked, ["doc", "tag"]).select("doc", "tag", "text", "places").mapInArrow(
        _cut_out(passage), "key long, doc long, tag int, start int, anchor int, snippet binary")
    found = snippets.repartition("key").sortWithinPartitions("key").mapInArrow(_resolve(resolver), MARKS)
    return marks.where("end >= 0").union(found)


def merged(spans: list[int] | None, size: int) -> list[tuple[int, int]]:
    """Packed spans in order, cut at ``size``; those that touch or overlap become one."""
    out: list[tuple[int, int]] = []
    first, last = 0, -1
    for span in sorted(spans or ()):
        start, end = span >> 32, span & 0xFFFFFFFF
        if start > last:
            if last >= 0:
                out.append((first, min(last, size)))
            first, last = start, end
        elif end > last:
            last = end
    return [*out, (first, min(last, size))] if last >= 0 else out


def with_spans(documents: DataFrame, spans: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text`` and all ``spans`` of every row, each packed as start * 2**32 + end; null if it has none."""
    texts = keyed_texts(documents.select(doc_id, text), text, doc_id)
    own = spans.groupBy("doc", "tag").agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")).alias("spans"))
    real = F.when(F.col("doc") != F.lit(-(1 << 63)).cast("long"), F.col("doc"))
    return texts.join(own, ["doc", "tag"], "left").select(real.alias("doc_id"), "text", "spans")
