"""IEEE-754 single-precision decoding of Modbus register words, as native expressions.

A meter answers a block read with unsigned 16-bit words; a float field spans two
of them. With ``ABCD`` order the first word is the high half, with ``CDAB`` the
second. Decoding is pure column arithmetic (no UDF), so it runs inside
whole-stage codegen on the executors:

    sign = bit 15 of hi, e = (hi >> 7) & 255, m = (hi & 127) * 2^16 + lo
    e == 255 -> +-infinity if m == 0 else NaN
    e == 0   -> +-m * 2^-149                (subnormal)
    else     -> +-(m + 2^23) * 2^(e - 150)

Every product is exact in double precision, so the result equals reading the
four bytes big-endian with ``struct.unpack('>f', ...)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_ORDERS = ("ABCD", "CDAB")


def word(words: Column, offset: int | Column) -> Column:
    """The word at a 0-based offset, or null when the block is too short."""
    index = offset if isinstance(offset, Column) else F.lit(offset)
    return F.get(words, index)


def float32_from_halves(hi: Column, lo: Column) -> Column:
    """The float whose high 16 bits are ``hi`` and low 16 bits ``lo``; null if either is."""
    exponent = F.shiftright(hi, 7).bitwiseAND(F.lit(255))
    mantissa = hi.bitwiseAND(F.lit(127)).cast("long") * F.lit(65536) + lo.cast("long")
    magnitude = (
        F.when(exponent == 255,
               F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exponent == 0, mantissa.cast("double") * F.lit(2.0 ** -149))
        .otherwise((mantissa + F.lit(1 << 23)).cast("double") * F.pow(F.lit(2.0), exponent - F.lit(150)))
    )
    sign = F.when(F.shiftright(hi, 15).bitwiseAND(F.lit(1)) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(hi.isNotNull() & lo.isNotNull(), sign * magnitude)


def decode_float(words: Column, offset: int, word_order: str = "ABCD") -> Column:
    """Decode the two words at ``offset`` in the given word order (no scaling)."""
    first, second = word(words, offset), word(words, offset + 1)
    if word_order == "ABCD":
        return float32_from_halves(first, second)
    if word_order == "CDAB":
        return float32_from_halves(second, first)
    raise ValueError(f"unknown word order {word_order!r}")


def decode_float_dynamic(words: Column, offset: Column, word_order: Column) -> Column:
    """Same as :func:`decode_float` with offset and order taken from columns (long-form decoding)."""
    first, second = word(words, offset), word(words, offset + F.lit(1))
    hi = F.when(word_order == "CDAB", second).otherwise(first)
    lo = F.when(word_order == "CDAB", first).otherwise(second)
    return float32_from_halves(hi, lo)


def is_finite(col: Column) -> Column:
    """True for a finite number; false for null, NaN and infinities."""
    return F.coalesce(~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), F.lit(False))
