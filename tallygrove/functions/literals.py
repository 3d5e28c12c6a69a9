"""Column literals built from Python lists and dictionaries."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit, try_element_at


def array_literal(values: Sequence, element_type: str = "string") -> Column:
    """Build a typed array literal, which may be empty. Values are sent to the JVM in one call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_by_index(
    values: Sequence, index: Column, element_type: str = "string"
) -> Column:
    """Return ``values[index]`` (zero-based), or null if the index is null or out of range."""
    return get(array_literal(values, element_type), index.cast("int"))


def lookup_by_key(mapping: Mapping[str, str], key: Column) -> Column:
    """Return ``mapping[key]`` from a small dictionary, or null if the key is missing."""
    return try_element_at(
        from_json(lit(json.dumps(dict(mapping))), "map<string, string>"), key
    )
