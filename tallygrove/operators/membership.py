"""Semi and anti joins against a key table of any size, without shuffling the probe side.

A Bloom filter is broadcast instead of the key table. It has no false negatives, but a few false positives. The
distinct keys that pass the filter are therefore checked against the key table, and the false positives are
broadcast too. Together they give an exact result for every row, and only distinct keys are shuffled.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, 2007), so a lookup is a single join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tallygrove.cluster import get_broadcast_threshold, fits_broadcast, materialize
from tallygrove.operators.joins import Lookup, natural_join

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16

_NUM_HASHES = 5
_CHUNK_WORDS = 64
_CHUNK = "_filter_chunk"
_WORDS = "_filter_words"
_PASSES = "_passes_filter"
_IMPOSTOR = "_is_impostor"


class KeySet:
    """The set of ``key`` values in a materialized table. Duplicates are allowed and null is a regular value.

    The Bloom filter is capped at the broadcast threshold. A larger set yields more false positives, and if those
    also exceed the threshold, they are joined with a salted shuffle. Results are exact in every case.
    """

    def __init__(
        self, members_df: DataFrame, key: str, bits_per_key: int = BITS_PER_KEY
    ):
        self._listed = members_df.select(key)
        self._key = key
        target_bytes = self._listed.count() * bits_per_key // 8
        self._chunks = max(
            1,
            min(target_bytes, get_broadcast_threshold(members_df.sparkSession))
            // (8 * _CHUNK_WORDS),
        )
        chunk, word_index, mask = self._address()
        words = self._listed.groupBy(
            chunk.alias(_CHUNK), word_index.alias("place")
        ).agg(bit_or(mask).alias("word"))
        chunks = words.groupBy(_CHUNK).agg(
            map_from_entries(collect_list(struct("place", "word"))).alias("set")
        )
        word_indices = sequence(lit(0), lit(_CHUNK_WORDS - 1))
        dense_words = transform(
            word_indices, lambda index: coalesce(try_element_at("set", index), lit(0))
        )
        self._filter = materialize(chunks.select(_CHUNK, dense_words.alias(_WORDS)))

    def mark(
        self, df: DataFrame, output_col: str, probe_keys: DataFrame | None = None
    ) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's key is in the set.

        ``df`` is scanned a second time for its keys, unless ``probe_keys`` is given, which must contain all of them.
        """
        false_positives = materialize(
            self.impostors(df if probe_keys is None else probe_keys).withColumn(
                _IMPOSTOR, lit(True)
            )
        )
        flagged = Lookup(false_positives, [self._key]).attach(self._probe(df))
        return flagged.withColumn(output_col, col(_PASSES) & isnull(_IMPOSTOR)).drop(
            _PASSES, _IMPOSTOR
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter, including false positives, to prefilter a shuffle join."""
        return self._probe(df).filter(_PASSES).drop(_PASSES)

    def impostors(self, df: DataFrame) -> DataFrame:
        """Return the false positives: distinct keys of ``df`` that pass the Bloom filter but are not in the set."""
        return natural_join(
            self.passing(df.select(self._key)).distinct(), self._listed, "anti"
        )

    def _probe(self, df: DataFrame) -> DataFrame:
        probe_type, member_type = (
            table.schema[self._key].dataType for table in (df, self._listed)
        )
        if probe_type != member_type:
            raise ValueError(
                f"{self._key} is {probe_type.simpleString()}, but the list holds {member_type.simpleString()}"
            )
        chunk, word_index, mask = self._address()
        joined = df.join(broadcast(self._filter), chunk == col(_CHUNK), "left")
        return joined.withColumn(
            _PASSES, get(_WORDS, word_index).bitwiseAND(mask).eqNullSafe(mask)
        ).drop(_CHUNK, _WORDS)

    def _address(self) -> tuple[Column, Column, Column]:
        """Return a key's filter chunk, its word index within that chunk, and its bit mask within that word."""
        key_hash = xxhash64(lit("bits"), self._key)
        word_index, *bits = (
            pmod(shiftright(key_hash, 6 * i), 64).cast("int")
            for i in range(_NUM_HASHES + 1)
        )
        mask = reduce(
            Column.bitwiseOR,
            [call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits],
        )
        return pmod(xxhash64(self._key), self._chunks), word_index, mask


def semi_join(
    df: DataFrame, members_df: DataFrame, key: str, probe_keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is in the materialized ``members_df`` (null-safe). See ``KeySet.mark``."""
    return _filter_by_membership(df, members_df, key, probe_keys, "semi")


def anti_join(
    df: DataFrame, members_df: DataFrame, key: str, probe_keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``members_df``: the complement of ``semi_join``."""
    return _filter_by_membership(df, members_df, key, probe_keys, "anti")


def _filter_by_membership(
    df: DataFrame,
    members_df: DataFrame,
    key: str,
    probe_keys: DataFrame | None,
    how: str,
) -> DataFrame:
    if fits_broadcast(members_df.select(key)):
        return natural_join(df, broadcast(members_df.select(key)), how)
    flagged = KeySet(members_df, key).mark(df, "_is_listed", probe_keys)
    return flagged.filter(col("_is_listed") == (how == "semi")).drop("_is_listed")
