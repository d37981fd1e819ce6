"""Database copy text: tab-separated rows for moving tables between sites.

Format (the text form of a database bulk copy):

* one line per row, no header, columns in table order separated by a tab;
* null is ``\\N``; inside text a backslash, tab, newline and carriage return
  are written ``\\\\``, ``\\t``, ``\\n``, ``\\r``;
* booleans ``t`` / ``f``; timestamps ``YYYY-MM-DD HH:MM:SS.ffffff+00`` in UTC;
* doubles as round-trip decimal text, ``NaN``, ``Infinity``, ``-Infinity``.

Encoding and decoding are column expressions (no UDF) and independent of the
session time zone. Files are written with the text source, one folder per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.timefns import DAY_US

NULL = "\\N"
_BS = "\\"


def _escape(c: Column) -> Column:
    out = F.replace(c, F.lit(_BS), F.lit(_BS + _BS))
    for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def _unescape(c: Column) -> Column:
    # Escapes are two characters starting with a backslash, so splitting on the
    # escaped backslash first leaves parts whose remaining escapes are unambiguous.
    parts = F.split(c, r"\\\\", -1)

    def fix(p: Column) -> Column:
        for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            p = F.replace(p, F.lit(esc), F.lit(raw))
        return p
    return F.array_join(F.transform(parts, fix), _BS)


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _timestamp_text(c: Column) -> Column:
    us = F.unix_micros(c)
    day_us = F.pmod(us, F.lit(DAY_US))
    days = ((us - day_us) / F.lit(DAY_US)).cast("int")
    secs = F.floor(day_us / F.lit(1_000_000)).cast("long")
    frac = F.pmod(day_us, F.lit(1_000_000))
    return F.concat(F.date_from_unix_date(days).cast("string"), F.lit(" "),
                    _two(F.floor(secs / 3600)), F.lit(":"), _two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"),
                    _two(F.pmod(secs, F.lit(60))), F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit("+00"))


def encode_field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        text = _escape(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("t")).otherwise(F.lit("f"))
    elif isinstance(dtype, T.TimestampType):
        text = _timestamp_text(c)
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)):
        text = c.cast("string")
    elif isinstance(dtype, T.DateType):
        text = c.cast("string")
    else:
        raise TypeError(f"copy text does not carry {dtype.simpleString()}")
    return F.coalesce(text, F.lit(NULL))


def to_copy_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row in copy-text format."""
    fields = [encode_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def decode_field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        value = _unescape(c)
    elif isinstance(dtype, T.BooleanType):
        value = c == F.lit("t")
    elif isinstance(dtype, T.TimestampType):
        value = F.to_timestamp(c, "yyyy-MM-dd HH:mm:ss.SSSSSSX")
    else:
        value = c.cast(dtype)
    return F.when(c == F.lit(NULL), F.lit(None).cast(dtype)).otherwise(value)


def from_copy_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse copy-text lines (column ``value``) with an explicit schema."""
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(*[decode_field(parts[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def write_copy_text(df: DataFrame, path: str) -> None:
    """Export a table as copy text into a new folder."""
    to_copy_lines(df).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_copy_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Import a copy-text folder with an explicit schema."""
    return from_copy_lines(spark.read.option("lineSep", "\n").text(path), schema)
