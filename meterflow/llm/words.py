"""Word splitting as Spark expressions, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of the six ASCII white-space characters separate words.
SPACE_RUN = r"[ \t-\r]+"

# Every ASCII character that is neither a digit nor a letter separates tokens;
# all characters beyond ASCII belong to tokens.
PUNCTUATION_RUN = r"[\x00-/:-@\[-`{-\x7f]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def space_words(text: Column) -> Column:
    """The words of a text as written, split at ASCII white space."""
    return F.array_remove(F.split(text, SPACE_RUN), "")


def tokens(text: Column) -> Column:
    """Words made of digits, ASCII letters and all non-ASCII characters."""
    return F.array_remove(F.split(text, PUNCTUATION_RUN), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def content_key(text: Column) -> Column:
    """A 128-bit digest by which equal texts find each other; a null text has its own."""
    return F.unhex(F.coalesce(F.md5(text), F.lit("")))


def gram_hashes(hashes: Column, size: int, seed: int = 0) -> Column:
    """For each run of ``size`` neighbours in an array of hashes, one 64-bit hash.

    ``hashes`` must be a column of an earlier projection, so that the lookups
    inside the lambda do not compute it again.
    """
    def combine(x: Column, i: Column) -> Column:
        return F.xxhash64(F.lit(seed), x, *[F.get(hashes, i + j) for j in range(1, size)])

    return F.slice(F.transform(hashes, combine), 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
