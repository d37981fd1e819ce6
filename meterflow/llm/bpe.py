"""Byte-level BPE encoding and decoding by backtracking over longest matches.

Texts are cut into pieces by the vocabulary's split pattern. A piece is encoded
from left to right: the trie of an Aho-Corasick automaton over the vocabulary (bytes
mapped to Latin-1 characters) yields the longest match at each place, which is tried
first, then its prefixes. A token may follow another only if the merge rules would leave the two
side by side; this test is memoised per pair. Where no token fits, the last one is
taken back and a shorter one tried, and a place that failed once is never entered
again, so the work grows linearly with the piece. The result equals that of applying
the merges one by one.

A null text is encoded like an empty one, as no tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pieces that a task remembers; beyond this it starts afresh.
REMEMBERED = 500_000
MAX_REMEMBERED = 64  # characters


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Codec:
    """Encoder and decoder for one vocabulary; each task builds its own from the ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.begins: dict[str, tuple[int, int]] = {}
        self.known: dict[str, bytes] = {}  # by piece
        self.chunks: dict[str, bytes] = {}  # by what follows a space
        self.by_latin = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.by_latin:
            self.automaton.add_word(token)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte or a token that no merge makes."""
        if token not in self.halves:
            parts = self._merge(self.tokens[token], token)
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _merge(self, text: bytes, below: int) -> list[int]:
        """Apply the merges of lower rank than ``below``, lowest first; used for single tokens only."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _made(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self._halves(token) is not None

    def _fit(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side.

        Both are taken apart in the reverse order of their merges. At each moment
        the pieces that touch must not have a merge that comes before the one
        undone last.
        """
        pair = (left, right)
        if left < 0 or not self._made(right):
            self.fits[pair] = self._made(right)
            return self.fits[pair]
        ranks, tokens = self.ranks, self.tokens
        # The rank of a merge across the boundary that would still have come too late, on equal rank the left goes first.
        limit, ok = len(ranks) + (1 << 40), True
        while True:
            joined = ranks.get(tokens[left] + tokens[right])
            if joined is not None and joined < limit:
                ok = False
                break
            a = self._halves(left) if len(tokens[left]) > 1 else None
            b = self._halves(right) if len(tokens[right]) > 1 else None
            if a is None and b is None:
                break
            if b is None or (a is not None and left > right):
                limit, left = left, a[1]
            else:
                # Equal ranks merge from the left, so the merge across the boundary would come first.
                limit, right = right + 1, b[0]
        self.fits[pair] = ok
        return ok

    def _longest_in(self, path: str) -> tuple[int, int]:
        """The longest token that a non-empty string begins with, and its length; (-1, 0) if there is none."""
        if path not in self.begins:
            size = len(path)
            while size and path[:size] not in self.by_latin:
                size -= 1
            self.begins[path] = (self.by_latin[path[:size]], size) if size else (-1, 0)
        return self.begins[path]

    def _encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        latin, end, most = data.decode("latin-1"), len(data), self.longest
        longest, begins, fits = self.automaton.longest_prefix, self.begins, self.fits
        chosen: list[int] = [-1]  # no token; everything that merges can make may follow it
        places: list[int] = []
        dead: set[int] = set()
        at, size = 0, longest(latin[:most])
        while at < end:
            last = chosen[-1]
            while size:
                path = latin[at:at + size]
                token, size = begins.get(path) or self._longest_in(path)
                if size:
                    fit = fits.get((last, token))
                    if (self._fit(last, token) if fit is None else fit) and at + size not in dead:
                        break
                    size -= 1
            if size:
                chosen.append(token)
                places.append(at)
                at += size
                size = longest(latin[at:at + most])
            else:
                dead.add(at)
                tried = places.pop()
                chosen.pop()
                at, size = tried, at - tried - 1
        return chosen[1:]

    def _encode_chunk(self, chunk: str) -> bytes:
        # A space and letters are one piece.
        pieces = [chunk] if chunk[1:].isalpha() and chunk[0] == " " else self.pieces(chunk)
        out = []
        for piece in pieces:
            spaced = piece[0] == " " and not piece[1:2].isspace() and len(piece) > 1
            store, key = (self.chunks, piece[1:]) if spaced else (self.known, piece)
            ids = store.get(key)
            if ids is None:
                found = self._encode_piece(piece)
                ids = pack(f"<{len(found)}I", *found)
                if len(piece) <= MAX_REMEMBERED:
                    store[key] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers.

        A space before a character that is not white space always begins a piece,
        so the text can be cut there and each chunk encoded once.
        """
        if len(self.known) + len(self.chunks) > REMEMBERED:
            self.known.clear()
            self.chunks.clear()
        first, *rest = text.split(" ")
        new = set(rest).difference(self.chunks)
        if any(not chunk or chunk[0].isspace() for chunk in new):
            joined, rest = rest, []
            for chunk in joined:
                if chunk and not chunk[0].isspace():
                    rest.append(chunk)
                elif rest:
                    rest[-1] += " " + chunk
                else:
                    first += " " + chunk
            new = set(rest).difference(self.chunks)
        chunks = self.chunks
        fresh = {chunk: self._encode_chunk(" " + chunk) for chunk in new}
        if any(len(chunk) > MAX_REMEMBERED for chunk in new):
            chunks = {chunk: fresh.get(chunk) or chunks[chunk] for chunk in rest}
            fresh = {chunk: ids for chunk, ids in fresh.items() if len(chunk) <= MAX_REMEMBERED}
        self.chunks.update(fresh)
        return self._encode_chunk(first) + b"".join(map(chunks.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = PATTERN,
           decoded: bool = False) -> DataFrame:
    """``document`` (all input columns but the text, in one struct) and ``ids``, packed as unsigned 32-bit integers.

    On request also ``decoded``, the bytes that the ids stand for, by the same codec, so that a task holds one vocabulary.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # the size of the vocabulary
    others = [F.col(c) for c in documents.columns if c != text] or [F.lit(None).cast("string").alias("none")]
    rows = documents.select(F.struct(*others).alias("document"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value, pattern)
        for batch in batches:
            ids = [codec.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(map(codec.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["document", "ids", "decoded"][:len(columns)])

    return rows.mapInArrow(run, rows.select("document", F.lit(b"").alias("ids"), *[F.lit(b"").alias("decoded")] * decoded).schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids stand for; other columns stay."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    at = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) if x else b""
                     for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    names = encoded.columns
    return encoded.mapInArrow(run, encoded.select("*", F.lit(b"").alias("decoded")).schema)
