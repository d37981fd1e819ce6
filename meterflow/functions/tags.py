"""Free-form tags of meters: a JSON object as text, read into a map."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fail(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_tags(text: str | None) -> dict[str, str]:
    """The top-level entries of a JSON object as text, numbers and booleans as written.

    Null, list and object values are left out, and of a repeated name all but the last.
    Text that is no JSON object has no tags.
    """
    try:
        found = json.loads(text or "", parse_int=str, parse_float=str, parse_constant=_fail)
    except (ValueError, RecursionError):
        return {}
    if not isinstance(found, dict):
        return {}
    return {name: value if isinstance(value, str) else json.dumps(value) for name, value in found.items() if isinstance(value, (str, bool))}


def tags_of(tags: Column) -> Column:
    """A map from tag names to values. Spark's own JSON functions rewrite numbers, and the registry has one row per meter."""
    return F.udf(parse_tags, "map<string,string>")(tags)
