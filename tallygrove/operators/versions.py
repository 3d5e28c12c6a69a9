"""Upsert into a stored table using an anti-join and a union, keeping the latest version of each row.

The table is range-partitioned by integer id, so a merge reads and rewrites only the partitions its batch affects.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, percentile_approx

from tallygrove.cluster import broadcast_if_small, collect_bounded, materialize
from tallygrove.sources.versioned import PARTITION_COLUMN, VersionedTable

ROWS_PER_RANGE = 2**20
MAX_RANGES = 1_000_000


class RangeUpsert:
    """Upsert a materialized batch into a table. Both must have one row per non-null ``key``.

    All id ranges have the same width. It is derived from the id density of the first batch, so that each range
    holds about ``rows_per_range`` rows even when ids are sparse.
    """

    def __init__(
        self,
        table: VersionedTable,
        incoming: DataFrame,
        key: str,
        version: str,
        rows_per_range: int = ROWS_PER_RANGE,
    ):
        self._table = table
        self._arrived = incoming
        self._key = key
        self._version = version
        commit = table.commit()
        self._width = (
            commit.notes["ids_per_range"]
            if commit.parts
            else _range_width(incoming, key, rows_per_range)
        )
        ranges = collect_bounded(
            incoming.select(self._range()).distinct(), MAX_RANGES, "ranges of ids"
        )
        self._touched = {range_id for (range_id,) in ranges}
        self._meets_stored = not self._touched.isdisjoint(map(int, commit.parts))
        self.stored = table.read_partitions(self._touched, incoming.schema)

    def commit(self, **metadata: Any) -> None:
        """Rewrite the affected partitions with the existing and incoming rows that are not superseded.

        Only ids and versions are compared. If the superseded ids fit the broadcast budget, existing rows are not
        shuffled and incoming rows are shuffled only once, regardless of batch size.
        """
        retained = (
            self._survivors() if self._meets_stored else (self.stored, self._arrived)
        )
        existing, incoming = (
            df.withColumn(PARTITION_COLUMN, self._range()) for df in retained
        )
        merged = existing.unionByName(incoming.hint("rebalance", PARTITION_COLUMN))
        self._table.replace_partitions(
            self._touched, merged, ids_per_range=self._width, **metadata
        )

    def _survivors(self) -> tuple[DataFrame, DataFrame]:
        """Return the existing and incoming rows to retain. A null version neither supersedes nor is superseded."""
        existing, incoming = (
            df.select(self._key, self._version).toDF("id", name)
            for name, df in (("old", self.stored), ("new", self._arrived))
        )
        matched = materialize(
            existing.join(incoming, "id").selectExpr("id", "new > old AS is_newer")
        )

        def drop_superseded(df: DataFrame, is_superseded: Column) -> DataFrame:
            superseded_ids = broadcast_if_small(
                matched.filter(is_superseded).select("id")
            ).alias("loser")
            join_condition = (col(f"own.{self._key}") == col("loser.id")) & isnotnull(
                f"own.{self._version}"
            )
            return df.alias("own").join(superseded_ids, join_condition, "anti")

        return drop_superseded(self.stored, col("is_newer")), drop_superseded(
            self._arrived, ~col("is_newer")
        )

    def _range(self) -> Column:
        return expr(f"`{self._key}` div {self._width}L")


def _range_width(df: DataFrame, key: str, rows_per_range: int) -> int:
    """Compute the range width, estimating id spacing from the interquartile range so outliers do not skew it."""
    row_count, quartiles = df.agg(
        count("*"), percentile_approx(key, [0.25, 0.75])
    ).first()
    id_spacing = 2 * (quartiles[1] - quartiles[0]) // row_count if row_count else 1
    return min(max(id_spacing, 1) * rows_per_range, 2**62)
