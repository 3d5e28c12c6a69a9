"""Pivot tables whose columns are derived from the data."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    map_from_entries,
    struct,
)

from tallygrove.cluster import collect_bounded, materialize
from tallygrove.functions.literals import lookup_by_index
from tallygrove.operators.joins import natural_join

MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class CountPivot:
    """A ``wide`` table of counts, and its ``legend`` of ``(position, column_name, value)`` for each count column."""

    wide: DataFrame
    legend: DataFrame


def pivot_counts(
    df: DataFrame, by: Sequence[str], pivot_col: str, max_columns: int = MAX_COLUMNS
) -> CountPivot:
    """Pivot each group's row counts into one column per ``pivot_col`` value, in code-point order with null last.

    No value is dropped or merged: ``CA``, ``ca`` and null each get a column, with names that are unique
    case-insensitively. More than ``max_columns`` values raise a ``ValueError``. The input is scanned once.
    """
    grouped = df.groupBy(*by, col(pivot_col).cast("string").alias("_value"))
    counts = materialize(grouped.agg(F.count("*").alias("_rows")))
    distinct_rows = collect_bounded(
        counts.select("_value").distinct(), max_columns, f"values of {pivot_col}"
    )
    values = sorted(
        (value for (value,) in distinct_rows), key=lambda value: (value is None, value)
    )
    columns = _column_names(pivot_col, values, by)
    position = col("id").cast("int")
    legend = df.sparkSession.range(len(values), numPartitions=1).select(
        position.alias("position"),
        lookup_by_index(columns, position).alias("column_name"),
        lookup_by_index(values, position).alias("value"),
    )
    indexed_counts = natural_join(
        counts, broadcast(legend.selectExpr("value AS _value", "position AS _position"))
    )
    counts_by_position = map_from_entries(
        collect_list(struct("_position", "_rows"))
    ).alias("_cells")
    pivot_exprs = [
        expr(f"coalesce(try_element_at(_cells, {i}), 0)").alias(name)
        for i, name in enumerate(columns)
    ]
    return CountPivot(
        indexed_counts.groupBy(*by).agg(counts_by_position).select(*by, *pivot_exprs),
        legend,
    )


def _column_names(
    prefix: str, values: Sequence[str | None], reserved: Sequence[str]
) -> list[str]:
    names = []
    used_names = {name.lower() for name in reserved}
    for value in values:
        base_name = re.sub(
            r"[^A-Za-z0-9]", "_", f"{prefix}_{'null' if value is None else value}"
        )
        candidates = (
            f"{base_name}_{suffix}" if suffix else base_name for suffix in count()
        )
        names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(names[-1].lower())
    return names
