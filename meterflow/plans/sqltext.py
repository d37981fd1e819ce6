"""Shared fragments of the DuckDB SQL that states what some jobs return.

The statements run over views named after the tables. Timestamps are handled
as epoch microseconds and returned as naive UTC timestamps.
"""

from __future__ import annotations


def bucket(col: str, micros: int) -> str:
    """SQL for the start of the UTC bucket of ``micros`` width containing ``col``."""
    return f"make_timestamp(epoch_us({col}) - epoch_us({col}) % {micros})"


def utc(col: str) -> str:
    """SQL for a timestamp column as a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({col}))"


# Blanks trimmed around zones and descriptions (ASCII white space and U+3000).
TRIM_CHARS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(12288)"


def trim(col: str) -> str:
    return f"trim({col}, {TRIM_CHARS})"


MINUTE, QUARTER, HOUR, DAY = 60_000_000, 900_000_000, 3_600_000_000, 86_400_000_000
