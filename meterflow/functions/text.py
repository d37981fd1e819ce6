"""Text helpers for registry attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around zones and descriptions: ASCII blanks and the
# full-width (ideographic) space common in CJK text.
WHITESPACE = " \t\n\r\x0b\x0c　"


def trimmed(col: Column | str) -> Column:
    """The text without surrounding white space."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))
