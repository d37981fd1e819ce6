"""Exact repeats of byte strings from suffix arrays and their common-prefix intervals.

Passages around shared anchors meet in blocks. Each block gets a suffix array, built
by prefix doubling, and the common prefixes of neighbours in it. One scan with a stack
walks the tree of common-prefix intervals. An interval whose members have different
bytes before them (or none) is a maximal repeat: it cannot be extended to the left,
nor, being an interval, to the right. The group lists all its occurrences.

A byte is removed if it is covered by a string of ``length`` bytes that also starts
in a text with a smaller id. Texts shorter than that, empty and null ones lose nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.anchors import Passage, Resolver, merged, repeated_spans, with_spans

LENGTH = 50
GRAM = 16


def suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The suffixes at ``starts`` in order of their first ``depth`` bytes, and the ranks of all strings of 8, 16, ... bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    packed = np.zeros(len(data), np.uint64)
    for i in range(8):
        packed = packed << np.uint64(8) | padded[i:i + len(data)]
    ranks, size = {}, 8
    while True:
        order = np.argsort(packed)
        ordered = packed[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        ranks[size] = rank
        # Twice this length covers the depth: the last step orders only the suffixes asked for.
        step = max(0, min(size, depth - size))
        packed = rank << np.uint64(32)
        packed[:len(data) - step] |= rank[step:]
        if 2 * size >= depth:
            return starts[np.argsort(packed[starts])], ranks
        size *= 2


def common_prefixes(data: np.ndarray, ranks: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to twice the largest ranked prefix."""
    shared = np.zeros(len(a), np.int64)
    last = len(data) - 1
    for size in sorted(ranks, reverse=True):
        x, y = a + shared, b + shared
        shared += np.where((np.maximum(x, y) <= last) & (ranks[size][np.minimum(x, last)] == ranks[size][np.minimum(y, last)]), size, 0)
    going = np.ones(len(a), bool)
    for _ in range(7):
        x, y = a + shared, b + shared
        going &= (np.maximum(x, y) <= last) & (data[np.minimum(x, last)] == data[np.minimum(y, last)])
        shared += going
    return shared


def repeat_groups(prefixes: list[int], before: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats as (length, first, last + 1) ranges of a suffix order, by one scan with a stack.

    ``prefixes[i]`` is what suffixes i - 1 and i share; ``before[i]`` the byte before
    suffix i, or a negative number of its own if there is none.
    """
    stack: list[list[int]] = []  # length, first member, byte before all members or -1 if they differ
    for i in range(1, len(before) + 1):
        now = prefixes[i] if i < len(before) else 0
        first, left = i - 1, before[i - 1]
        while stack and stack[-1][0] > now:
            length, first, own = stack.pop()
            left = own if own == left else -1
            if left < 0:
                yield length, first, i
        if now >= least:
            if stack and stack[-1][0] == now:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == left else -1
            else:
                stack.append([now, first, left])
        elif stack:
            raise AssertionError("intervals end where prefixes are short")


def _promising(anchor: np.ndarray, snippets: list[bytes], length: int, gram: int) -> np.ndarray:
    """Snippets that may share a string of ``length`` bytes around their anchor.

    Such a string has at least half of its other bytes on one side of the anchor, so
    the anchor with that many bytes before or behind it occurs twice.
    """
    half = (length - gram + 1) // 2
    behind = [s[a:a + gram + half] for a, s in zip(anchor.tolist(), snippets)]
    before = [s[max(0, a - half):a + gram] for a, s in zip(anchor.tolist(), snippets)]
    n_behind, n_before = Counter(behind), Counter(before)
    return np.array([i for i, (x, y) in enumerate(zip(behind, before)) if n_behind[x] > 1 or n_before[y] > 1], int)


def shared_strings(length: int = LENGTH, gram: int = GRAM) -> Resolver:
    """A resolver that finds, in a block of snippets, what snippets of smaller ids hold too."""
    def resolve(_: np.ndarray, doc: np.ndarray, start: np.ndarray, anchor: np.ndarray, snippets: list[bytes]):
        rows = _promising(anchor, snippets, length, gram)
        if not len(rows):
            return rows, rows, rows
        doc, snippets = doc[rows], [snippets[i] for i in rows.tolist()]
        sizes = np.array([len(s) for s in snippets])
        begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        data = np.frombuffer(b"\0".join([*snippets, b""]), np.uint8)
        owner = np.repeat(np.arange(len(snippets)), sizes + 1)
        room = (begins + sizes)[owner] - np.arange(len(data))
        starts = np.nonzero(room >= length)[0]
        if not len(starts):
            return starts, starts, starts
        order, ranks = suffix_array(data, starts, int(sizes.max()))
        prefixes = np.concatenate([[0], common_prefixes(data, ranks, order[:-1], order[1:])])
        prefixes[1:] = np.minimum(prefixes[1:], np.minimum(room[order[1:]], room[order[:-1]]))
        prefixes[prefixes < length] = 0
        before = np.where(order > begins[owner[order]], data[order - 1].astype(np.int64), -2 - np.arange(len(order)))
        # Families of suffixes that share ``length`` bytes; without two different bytes before them they extend to the left.
        heads = np.nonzero(prefixes == 0)[0]
        diverse = np.minimum.reduceat(before, heads) < np.maximum.reduceat(before, heads)
        kept = np.repeat(diverse, np.diff(np.append(heads, len(order))))
        order, prefixes, before = order[kept], prefixes[kept], before[kept]
        docs, reach = doc[owner[order]], np.zeros(len(order), np.int64)
        for size, first, last in repeat_groups(prefixes.tolist(), before.tolist(), length):
            own = docs[first:last]
            np.maximum(reach[first:last], np.where(own > own.min(), size, 0), out=reach[first:last])
        hit = np.nonzero(reach)[0]
        which = owner[order[hit]]
        first = order[hit] - begins[which]
        return rows[which], first, first + reach[hit]

    return resolve


def repeated_strings(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Byte spans of every text that repeat a text with a smaller id; see ``repeated_spans``."""
    return repeated_spans(documents, Passage(length, GRAM, words=False, within_text=False), shared_strings(length), text, doc_id)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def without_repeated_strings(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """What is left of every text, as bytes, and how much was removed."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, body, spans in zip(*(c.to_pylist() for c in batch.columns)):
                gone = merged(spans, len(body))
                ends = [0, *(e for _, e in gone)]
                kept = b"".join(body[a:b] for a, b in zip(ends, [*(s for s, _ in gone), len(body)]))
                rows.append((doc, len(body), len(body) - len(kept), len(gone), kept))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_strings(documents, text, doc_id, length)
    return with_spans(documents, spans, text, doc_id).mapInArrow(cut, KEPT)
