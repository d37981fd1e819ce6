"""Runs: stretches of a text in which the same words come round again and again.

A run with period q holds the same word at every two places q apart, its smallest period
is q, and no neighbouring word continues it. Runs of four periods and six words or more
are found by a suffix automaton. Its suffix links form a tree in which the path from the
root to the state of a prefix holds all endings of that prefix. Word by word, the path of
the next prefix is coloured with its end. The path then falls into segments of older
colours, each of which tells where its endings occurred last. If that was less than their
length ago, the text between repeats at once: a square, which is extended to its run. The
paths are kept as splay trees (link-cut access), so that colouring costs logarithmic time.

Three neighbouring words of a run recur at least three times within it. Words for which
that does not hold in their text, or in the stretch that remains of it, cannot be part of a
run, and the automaton is spared them.

Null and empty texts have no words and no runs. Every row is looked at by itself, so
repeated rows have equal results. Input columns travel inside one struct and never clash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_EXPONENT = 4

SLICE_WORDS = 1 << 18  # words looked at together
REMEMBERED = 1_000_000  # different words numbered before numbering starts anew
COUNTER_BITS = 20

RUNS = "array<struct<start:long,length:long,period:long>>"
Run = tuple[int, int, int]  # start, length, period


class SuffixTree:
    """The suffix links of an automaton over ``words`` as a tree, with coloured root paths."""

    def __init__(self, words: list[int]):
        # State 1 is the root; state 0 stands for no state.
        length, link, moves = [0, 0], [0, 0], [{}, {}]
        self.prefixes = []
        last = 1
        for word in words:
            state, at = len(length), last
            length.append(length[last] + 1)
            link.append(1)
            moves.append({})
            while at and word not in moves[at]:
                moves[at][word] = state
                at = link[at]
            if at:
                target = moves[at][word]
                if length[target] != length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    moves.append(moves[target].copy())
                    link[target] = copy
                    while at and moves[at].get(word) == target:
                        moves[at][word] = copy
                        at = link[at]
                    target = copy
                link[state] = target
            self.prefixes.append(state)
            last = state
        self.length = length
        # Splay trees over path segments: children towards and away from the root, and a parent that may be in another segment.
        self.above, self.below, self.parent = [0] * len(length), [0] * len(length), link
        self.colour = [-1] * len(length)  # valid at the top of a splay tree, for all of its segment

    def _raise(self, x: int) -> None:
        """Bring a state to the top of its splay tree."""
        above, below, parent = self.above, self.below, self.parent
        while True:
            y = parent[x]
            if not y or (above[y] != x and below[y] != x):
                return
            z = parent[y]
            inner = z and (above[z] == y or below[z] == y)
            if inner and (above[z] == y) == (above[y] == x):
                self._rotate(y)
                self._rotate(x)
            elif inner:
                self._rotate(x)
                self._rotate(x)
            else:
                self._rotate(x)

    def _rotate(self, x: int) -> None:
        above, below, parent = self.above, self.below, self.parent
        y = parent[x]
        z = parent[y]
        if above[z] == y:
            above[z] = x
        elif below[z] == y:
            below[z] = x
        else:
            self.colour[x] = self.colour[y]
        if above[y] == x:
            moved = above[y] = below[x]
            below[x] = y
        else:
            moved = below[y] = above[x]
            above[x] = y
        if moved:
            parent[moved] = y
        parent[y], parent[x] = x, z

    def recolour(self, end: int) -> Iterator[tuple[int, int]]:
        """Colour the path of the prefix that ends at ``end``: (earlier end, shared length) of each older segment."""
        colour, length, below, parent = self.colour, self.length, self.below, self.parent
        state, lower = self.prefixes[end], 0
        while state:
            self._raise(state)
            if colour[state] >= 0:
                yield colour[state], length[state]
            if below[state]:
                colour[below[state]] = colour[state]
            below[state] = lower
            lower, state = state, parent[state]
        colour[lower] = end


def runs_of(words: list[int]) -> list[Run]:
    """All runs of a sequence, by the squares that recolouring shows."""
    tree, found, reached = SuffixTree(words), [], {}
    for end in range(len(words)):
        for earlier, shared in tree.recolour(end):
            period = end - earlier
            if shared + period < max(MIN_WORDS, MIN_EXPONENT * period) or reached.get(period, -1) >= end:
                continue
            start, stop = end + 1 - shared - period, end + 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            found.append((start, stop - start, period))
            reached[period] = stop - 1
    return found


def promising(words: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, each of one owner, outside of which there are no runs."""
    at, stretch = np.arange(len(words)), owner.astype(np.uint64)
    while len(at) >= MIN_WORDS:
        own = words[at].astype(np.uint64)
        same = stretch[2:] == stretch[:-2]
        mixed = ((stretch[2:] * np.uint64(0x9E3779B97F4A7C15) ^ own[:-2]) * np.uint64(0xD6E8FEB86659FD93) ^ own[1:-1])
        mixed = (mixed * np.uint64(0xC2B2AE3D27D4EB4F) ^ own[2:]) * np.uint64(0x9E3779B97F4A7C15)
        # Hashes that share a counter only let more words through.
        slot = (mixed >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
        often = same & (np.bincount(slot, minlength=1 << COUNTER_BITS)[slot] >= MIN_EXPONENT - 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], often, [0]])))
        starts, stops = edges[::2], edges[1::2] + 2
        long = stops - starts >= MIN_WORDS
        starts, stops = starts[long], stops[long]
        sizes = stops - starts
        if sizes.sum() > 0.9 * len(at):
            return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(starts, stops)]
        stretch = np.repeat(np.arange(len(starts), dtype=np.uint64), sizes)
        at = at[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    return []


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those that a run repeats."""
    if runs:
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~gone).tolist()]
    return b" ".join(words)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    for batch in batches:
        done = 0
        while done < batch.num_rows:
            texts, sizes = [], []
            while done + len(texts) < batch.num_rows and (not sizes or sum(sizes) < SLICE_WORDS):
                for text in batch.column(1).slice(done + len(texts), 64).to_pylist():
                    texts.append(text.split())
                    sizes.append(len(texts[-1]))
            ids = np.fromiter((numbers[w] for words in texts for w in words), np.int64, sum(sizes))
            begins = np.cumsum([0, *sizes])
            runs: list[list[Run]] = [[] for _ in texts]
            for start, stop in promising(ids, np.repeat(np.arange(len(texts)), sizes)):
                own = int(np.searchsorted(begins, start, side="right")) - 1
                runs[own] += [(start - int(begins[own]) + s, n, q) for s, n, q in runs_of(ids[start:stop].tolist())]
            for own in runs:
                own.sort(key=lambda r: (r[0], r[2]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(texts)), pa.array(sizes, pa.int64()),
                 pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], kind),
                 pa.array([_collapsed(words, own) for words, own in zip(texts, runs)], pa.binary())],
                ["document", "n_words", "runs", "collapsed"])
            done += len(texts)
            if len(numbers) > REMEMBERED:
                numbers = defaultdict(count().__next__)


def periodic_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``document`` (all input columns), ``n_words``, its ``runs`` by start, and the ``collapsed`` text.

    The collapsed text has one period of each run left, and single spaces between words.
    """
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = rows.select("document", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUNS).alias("runs"),
                         F.lit(None).cast("binary").alias("collapsed")).schema
    return rows.mapInArrow(_find, schema).withColumn("collapsed", F.col("collapsed").cast("string"))
