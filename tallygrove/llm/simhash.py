"""SimHash fingerprints of sliding word windows, and a multi-index for searching them by Hamming distance.

Bit i of a fingerprint is the majority vote of bit i over the window's word hashes (Charikar, 2002). Each hash is
salted by its position in the window; otherwise a frequent word would dominate and make all its windows look similar.
The 64 vote counters are bit-sliced, with one 64-bit column per bit plane, so each word costs about six bitwise
operations in generated code. Windows that start at the same word share their counters.
"""

from collections.abc import Mapping, Sequence
from itertools import batched, combinations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, posexplode

from tallygrove.cluster import materialize
from tallygrove.functions.literals import array_literal, lookup_by_index
from tallygrove.llm.word_runs import join_to_index

# Process only a few words per projection to keep expressions and generated methods small.
_WORDS_PER_STEP = 4


def position_salt(position: int) -> int:
    return xxhash.xxh3_64_intdigest(str(position).encode()) >> 1


def window_fingerprints(
    df: DataFrame, sizes: Sequence[int], stride: int, strided_from: int = 0
) -> DataFrame:
    """Explode the word ``hashes`` into one row per window, with its ``start``, ``size`` and ``fingerprint``.

    Windows shorter than ``strided_from`` words start at every word, and the rest at multiples of ``stride``. No votes
    are counted for skipped windows. ``sizes`` must be ascending, and odd to avoid tied votes.
    """
    start = col("start")
    size = col("size")
    spec_index = col("place")
    starts = expr(
        f"explode(sequence(0, greatest(size(hashes) - {sizes[0]}, 0), {stride}))"
    )
    windows = df.withColumn("start", starts)
    specs = []
    for shift in range(stride):
        if shift_sizes := [
            n_words for n_words in sizes if not shift or n_words < strided_from
        ]:
            windows = _with_fingerprints(windows, shift, shift_sizes)
            specs += [
                (shift, n_words, f"fingerprint_{shift}_{n_words}")
                for n_words in shift_sizes
            ]
    shifts, lengths, fingerprint_cols = zip(*specs)
    exploded = windows.select(
        *df.columns,
        start,
        posexplode(array(*fingerprint_cols)).alias("place", "fingerprint"),
    )
    bounds = {
        "start": start + array_literal(shifts, "int")[spec_index],
        "size": array_literal(lengths, "int")[spec_index],
    }
    return (
        exploded.withColumns(bounds)
        .filter(start + size <= F.size("hashes"))
        .drop("hashes", "place")
    )


def _with_fingerprints(
    windows: DataFrame, shift: int, sizes: Sequence[int]
) -> DataFrame:
    """Add ``fingerprint_<shift>_<size>`` for the windows that begin ``shift`` words after ``start``."""
    output_cols = list(windows.columns)
    plane_cols = []
    n_counted = 0
    for n_words in sorted(
        {*sizes, *range(_WORDS_PER_STEP - 1, sizes[-1], _WORDS_PER_STEP)}
    ):
        positions = range(n_counted, n_words)
        votes = [
            f"(coalesce(get(hashes, start + {shift + pos}), 0L) ^ {position_salt(pos)}L)"
            for pos in positions
        ]
        sums = _increment_counters_sql(plane_cols, votes, n_words.bit_length())
        plane_cols = [f"digit_{n_words}_{i}" for i in range(len(sums))]
        n_counted = n_words
        fingerprint_exprs = (
            {
                f"fingerprint_{shift}_{n_words}": _threshold_bits_sql(
                    sums, (n_words + 1) // 2
                )
            }
            if n_words in sizes
            else {}
        )
        exprs = dict(zip(plane_cols, sums)) | fingerprint_exprs
        windows = windows.selectExpr(
            *output_cols, *[f"{sql} AS {name}" for name, sql in exprs.items()]
        )
        output_cols += list(fingerprint_exprs)
    return windows.select(*output_cols)


def _increment_counters_sql(
    bit_planes: Sequence[str], votes: Sequence[str], width: int
) -> list[str]:
    """Build SQL for the counters' ``width`` bit planes, least significant first, after adding all ``votes``."""
    sums = []
    for i in range(width):
        plane, *addends = [*bit_planes[i : i + 1], *votes]
        votes = []
        for pair in batched(addends, 2):
            parity = f"({' ^ '.join(pair)})"
            votes.append(
                f"(({plane} & {parity}) | ({' & '.join(pair)}))"
                if len(pair) == 2
                else f"({plane} & {parity})"
            )
            plane = f"({plane} ^ {parity})"
        sums.append(plane)
    return sums


def _threshold_bits_sql(bit_planes: Sequence[str], threshold: int) -> str:
    """Build SQL for a bitmask of the counters that are at least ``threshold``."""
    mask_sql = "-1L"
    for i, plane in enumerate(bit_planes):
        if threshold % (2 << i):
            mask_sql = f"({plane} {'&' if threshold >> i & 1 else '|'} {mask_sql})"
    return mask_sql


def block_masks(radius: int) -> list[int]:
    """Return a bitmask for each way to choose ``radius`` of a fingerprint's ``2 * radius`` blocks.

    Two fingerprints within Hamming distance ``radius`` are equal under at least one of the masks.
    """
    if not radius:
        return [-1]
    block_subsets = combinations(range(2 * radius), radius)
    masks = [
        sum(1 << bit for bit in range(64) if bit % (2 * radius) in blocks)
        for blocks in block_subsets
    ]
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def join_within_radius(
    windows: DataFrame, indexed: DataFrame, radii: Mapping[int, int]
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` values are within the Hamming radius for that size.

    Uses one index per mask (Manku, Jain and Das Sarma, 2007), so a pair is returned once per matching index.
    Each join key covers about 32 bits, so chance collisions are rare even with millions of fingerprints.
    """
    masks_by_size = [
        block_masks(radii[size]) if size in radii else []
        for size in range(max(radii) + 1)
    ]

    def with_join_keys(df: DataFrame) -> DataFrame:
        masked = df.withColumn(
            "mask", explode(lookup_by_index(masks_by_size, col("size"), "array<long>"))
        )
        return masked.withColumn(
            "key", expr("xxhash64(mask ^ size, fingerprint & mask)")
        ).drop("mask")

    index = materialize(
        with_join_keys(indexed)
        .withColumnRenamed("fingerprint", "indexed_fingerprint")
        .drop("size")
    )
    radius = lookup_by_index(
        [radii.get(size) for size in range(max(radii) + 1)], col("size"), "int"
    )
    return join_to_index(with_join_keys(windows), index).filter(
        expr("bit_count(fingerprint ^ indexed_fingerprint)") <= radius
    )
