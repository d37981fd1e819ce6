"""Repeated passages of words from relative Lempel-Ziv parsing.

The reference is the corpus itself, dealt out in blocks by anchor, each indexed in the
order of ids and places. A text is factored greedily against every block that holds one
of its anchors: a factor is the longest run of words that the block has seen earlier.
A passage of ``LENGTH`` words may begin inside one factor and end in the next, so the
search resumes at the first passage that crosses a factor's end, not behind it.

A word is removed if a passage around it starts earlier: in a text with a smaller id, or
before it in the same text. Texts with fewer words, empty and null ones lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.anchors import Passage, Resolver, merged, repeated_spans, with_spans

LENGTH = 20
GRAM = 8


def earlier_factors(length: int = LENGTH) -> Resolver:
    """A resolver that parses snippets in order against the ones before them."""
    def resolve(key: np.ndarray, doc: np.ndarray, start: np.ndarray, _: np.ndarray, snippets: list[bytes]):
        which, firsts, lasts = [], [], []
        index: dict[tuple[bytes, ...], tuple[int, int, list[bytes], int]] = {}
        block = None
        for row in np.lexsort((start, doc, key)).tolist():
            if key[row] != block:
                block = key[row]
                index.clear()
            words, own, begin = snippets[row].split(), int(doc[row]), int(start[row])
            at = 0
            while at + length <= len(words):
                passage = tuple(words[at:at + length])
                seen = index.setdefault(passage, (own, begin + at, words, at))
                if seen[:2] >= (own, begin + at):
                    at += 1
                    continue
                _, _, source, there = seen
                end = at + length
                while end < len(words) and there + end - at < len(source) and words[end] == source[there + end - at]:
                    end += 1
                which.append(row)
                firsts.append(at)
                lasts.append(end)
                at = end - length + 1
        return np.array(which, int), np.array(firsts, int), np.array(lasts, int)

    return resolve


def repeated_passages(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Word spans of every text that repeat an earlier passage; see ``repeated_spans``."""
    return repeated_spans(documents, Passage(length, GRAM, words=True, within_text=True), earlier_factors(length), text, doc_id)


KEPT = "doc_id long, n_words long, n_removed long, kept binary"


def without_repeated_passages(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """The words left of every text, joined by single spaces, and how many were removed."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, body, spans in zip(*(c.to_pylist() for c in batch.columns)):
                words = body.split()
                gone = merged(spans, len(words))
                ends = [0, *(e for _, e in gone)]
                kept = [w for a, b in zip(ends, [*(s for s, _ in gone), len(words)]) for w in words[a:b]]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept)))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    spans = repeated_passages(documents, text, doc_id, length)
    return with_spans(documents, spans, text, doc_id).mapInArrow(cut, KEPT)
