"""Null-safe joins with handling for skewed keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallygrove.cluster import fits_broadcast, materialize, get_shuffle_partitions

ROWS_PER_SALT = 2_000_000

_MAX_TASK_WAVES = 8
_HASH = "_key_hash"
_SALT = "_salt"
_SALTS = "_salts"
_TILE = "_tile"


def natural_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    on: Sequence[str] | None = None,
) -> DataFrame:
    """Perform a null-safe join on the given columns, or on all common columns by default.

    ``how`` is ``inner``, ``left``, ``full``, ``semi`` or ``anti``. Each key column appears once in the result.
    Other common columns get the suffixes ``_x`` and ``_y``.
    """
    common_cols = [name for name in left.columns if name in right.columns]
    keys = _join_keys(left, right, on)
    conflicting_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in common_cols if name not in keys]
    )
    right_keys = {key: f"_right_{key}" for key in keys}
    joined_df = left.withColumnsRenamed(
        {name: f"{name}_x" for name in conflicting_cols}
    ).join(
        right.withColumnsRenamed(
            right_keys | {name: f"{name}_y" for name in conflicting_cols}
        ),
        [col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()],
        how,
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def _join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str] | None
) -> list[str]:
    keys = (
        [name for name in left.columns if name in right.columns]
        if on is None
        else list(on)
    )
    if not keys:
        raise ValueError(
            f"nothing to join on: {left.columns} and {right.columns} share no column"
        )
    return keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    on: Sequence[str] | None = None,
    rows_per_tile: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a ``natural_join`` with salting for many-to-many keys. ``how`` is ``inner``, ``left`` or ``full``.

    A key with m rows on one side and s on the other produces m * s rows. Spark's skew handling cannot detect this from
    the input size, and cannot split a full join. Keys are therefore counted first. A skewed key's rows are hashed into
    salt buckets on each side, and each bucket is replicated for every bucket on the other side. Each pair of buckets
    (a *tile*) produces about ``rows_per_tile`` rows, and every pair of matching rows falls in exactly one tile.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"a salted join is inner, left or full, not {how}")
    keys = _join_keys(left, right, on)
    skewed_keys_df = materialize(
        _plan_skewed_key_splits(left.select(*keys), right.select(*keys), rows_per_tile)
    )
    num_tiles = skewed_keys_df.agg(
        F.sum(col("_left_parts") * col("_right_parts"))
    ).first()[0]
    if not num_tiles:
        return natural_join(left, right, how, keys)
    bucket_lookup = Lookup(skewed_keys_df, keys)
    tile_type = (
        skewed_keys_df.select(*keys)
        .schema.add("_left", "long")
        .add("_right", "long")
        .simpleString()
    )
    # An explicit partition count stops Spark from coalescing tiles based on their small input size.
    shuffle_partitions = get_shuffle_partitions(left.sparkSession)
    num_partitions = min(
        max(shuffle_partitions, num_tiles), _MAX_TASK_WAVES * shuffle_partitions
    )
    common_cols = set(left.columns) & set(right.columns)

    def partition_by_tile(
        df: DataFrame, this_side: str, other_side: str, suffix: str
    ) -> DataFrame:
        # The partition ID spreads out duplicate rows and, unlike a random salt, is stable across task retries.
        row_hash = xxhash64(
            spark_partition_id(),
            *[name for name, dtype in df.dtypes if "map<" not in dtype],
        )
        num_buckets, num_replicas = (
            coalesce(f"{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        salted_df = bucket_lookup.attach(df.withColumn(this_side, row_hash)).withColumn(
            this_side, pmod(this_side, num_buckets)
        )
        replicated_df = salted_df.withColumn(
            other_side, explode(sequence(lit(0), num_replicas - 1))
        )
        tile = struct(*keys, "_left", "_right").cast(tile_type).alias(_TILE)
        is_paired = coalesce("_is_paired", lit(False)).alias(f"{this_side}_is_paired")
        value_cols = [
            col(name).alias(name + suffix if name in common_cols else name)
            for name in df.drop(*keys).columns
        ]
        return replicated_df.select(tile, is_paired, *value_cols).repartition(
            num_partitions, _TILE
        )

    # Null struct fields already compare equal. A cast or a null-safe comparison would trigger another shuffle.
    right_tiles_df = partition_by_tile(right, "_right", "_left", "_y").hint("merge")
    joined_df = partition_by_tile(left, "_left", "_right", "_x").join(
        right_tiles_df, _TILE, how
    )
    # A replica has no match if the other side's bucket is empty. Drop it, as the row still matches in another tile.
    paired_flags = col("_left_is_paired"), col("_right_is_paired")
    valid_df = joined_df.filter(
        paired_flags[0].eqNullSafe(paired_flags[1]) | ~coalesce(*paired_flags)
    )
    keyed_df = valid_df.withColumns({key: col(_TILE)[key] for key in keys})
    return keyed_df.select(*natural_join(left, right, how, keys).columns)


def _plan_skewed_key_splits(
    left_keys_df: DataFrame, right_keys_df: DataFrame, rows_per_tile: int
) -> DataFrame:
    """Compute the number of salt buckets on each side for every skewed key.

    Tiles are square when both sides are large, which minimizes replication. Keys on only one side are not replicated.
    """
    is_left = col("_is_left")
    all_keys_df = left_keys_df.withColumn("_is_left", lit(True)).union(
        right_keys_df.withColumn("_is_left", lit(False))
    )
    counts = count_if(is_left), count_if(~is_left)

    def get_num_buckets(row_count: Column, other_count: Column) -> Column:
        bucket_size = greatest(
            lit(math.isqrt(rows_per_tile)),
            floor(rows_per_tile / greatest(other_count, lit(1))),
        )
        return greatest(ceil(row_count / bucket_size), lit(1))

    bucket_counts_df = all_keys_df.groupBy(*left_keys_df.columns).agg(
        get_num_buckets(*counts).alias("_left_parts"),
        get_num_buckets(*reversed(counts)).alias("_right_parts"),
        (least(*counts) > 0).alias("_is_paired"),
    )
    return bucket_counts_df.filter(greatest("_left_parts", "_right_parts") > 1)


class Lookup:
    """A materialized lookup table with one row per key, used to enrich a larger DataFrame.

    Its size is checked once. If it fits the broadcast threshold, the larger DataFrame is not shuffled. Otherwise
    a shuffle join is used, and each skewed key is salted across tasks in proportion to its row count.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        rows_per_salt: int = ROWS_PER_SALT,
    ):
        self._table = lookup_df
        self._keys = list(keys)
        self._rows_per_salt = rows_per_salt
        self._small = fits_broadcast(lookup_df)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table to ``df``. Unmatched rows get nulls in the added columns."""
        if not self._keys:
            row = self._table.first() or dict.fromkeys(self._table.columns)
            return df.withColumns(
                {name: lit(row[name]).cast(dtype) for name, dtype in self._table.dtypes}
            )
        if self._small:
            return natural_join(df, broadcast(self._table), "left", self._keys)
        return self._attach_salted(df)

    def fetch(
        self, df: DataFrame, keys: Mapping[str, Column], value_col: str, output_col: str
    ) -> DataFrame:
        """Look up ``value_col`` using the join key expressions in ``keys`` and add it to ``df`` as ``output_col``."""
        keyed_df = df.select(
            struct("*").alias("_row"), *[keys[key].alias(key) for key in self._keys]
        )
        return self.attach(keyed_df).select("_row.*", col(value_col).alias(output_col))

    def _attach_salted(self, df: DataFrame) -> DataFrame:
        # The broadcast holds at most two numbers per ``rows_per_salt`` rows: 500,000 entries for a trillion rows.
        key_hash = xxhash64(*self._keys)
        salt_counts_df = df.groupBy(key_hash.alias(_HASH)).agg(
            ceil(count("*") / self._rows_per_salt).alias(_SALTS)
        )
        skewed_keys_df = broadcast(materialize(salt_counts_df.filter(col(_SALTS) > 1)))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return (
                side_df.join(skewed_keys_df, key_hash == col(_HASH), "left")
                .withColumn(_SALT, salt)
                .drop(_HASH, _SALTS)
            )

        # The partition ID spreads out even duplicate rows and, unlike a random salt, is stable across task retries.
        num_salts = coalesce(_SALTS, lit(1))
        salted_df = add_salt(df, spark_partition_id() % num_salts)
        replicated_df = add_salt(self._table, explode(sequence(lit(0), num_salts - 1)))
        return natural_join(
            salted_df, replicated_df, "left", [*self._keys, _SALT]
        ).drop(_SALT)


def attach(
    df: DataFrame, aggregates_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to its group's aggregates, or to the global aggregates if ``group_cols`` is empty."""
    return Lookup(materialize(aggregates_df), group_cols).attach(df)
