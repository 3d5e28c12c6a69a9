"""Compress embeddings into a few bytes each using product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of its nearest codebook centroid.
All arithmetic uses integers, so codebooks and codes are deterministic regardless of partitioning or task retries.
Each training iteration scans all vectors without shuffling them: tasks emit one sum per centroid and component.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    flatten,
    get,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
    zip_with,
)

from tallygrove.functions.literals import array_literal
from tallygrove.functions.numbers import is_finite
from tallygrove.llm.gnat import MAX_SQUARED_DISTANCE, Gnat, NearestNeighbors
from tallygrove.operators.columns import named


@dataclass(frozen=True)
class CodeSettings:
    """Settings for training ``parts`` codebooks of ``entries`` centroids each over ``rounds`` iterations.

    Each component x is converted to the integer ``floor(scale * x)``.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if (
            min(self.parts, self.scale, self.rounds + 1) < 1
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                f"sizes must be positive, and an entry's number must fit in a byte: {self}"
            )


def is_encodable(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return (
        has_no_nulls & is_finite(array_min(vector)) & is_finite(array_max(vector))
    ).eqNullSafe(True)


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """A fitted quantiser whose integer ``codebooks`` are indexed by subspace, centroid and component."""

    codebooks: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: CodeSettings = CodeSettings(),
        key_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "ProductQuantizer":
        """Train the codebooks, skipping vectors that are null, empty or contain null or non-finite values.

        Centroids are initialised from the vectors with the smallest keys, with null keys last and ties broken by
        vector. The number of centroids is capped at the number of vectors, so empty input yields none. Each iteration
        updates a centroid to the floored mean of its assigned subvectors, including duplicates. Centroids with no
        assignments are unchanged.

        Raises ``ValueError`` unless all vectors have the same dimension and it is divisible by ``settings.parts``.
        """
        vectors_df = df.select(
            named(key_col).alias("key"), named(vector_col).alias("vector")
        )
        valid_df = vectors_df.filter(is_encodable(col("vector")))
        min_dim, max_dim = valid_df.agg(
            F.min(size("vector")), F.max(size("vector"))
        ).first()
        if min_dim != max_dim or (max_dim or 0) % settings.parts:
            raise ValueError(
                f"vectors of {min_dim} to {max_dim} components make no {settings.parts} equal parts"
            )
        untrained = cls(
            np.zeros((settings.parts, 0, (max_dim or 0) // settings.parts), np.int64),
            settings.scale,
        )
        if max_dim is None:
            return untrained
        initial_rows = (
            valid_df.orderBy(asc_nulls_last("key"), "vector")
            .limit(settings.entries)
            .collect()
        )
        quantizer = cls(
            untrained._in_parts(pa.array([row.vector for row in initial_rows])),
            settings.scale,
        )
        for _ in range(settings.rounds):
            quantizer = quantizer._refined(valid_df.select("vector"))
        return quantizer

    @property
    def digest(self) -> str:
        """The SHA-256 of the codebooks as comma-separated decimals. Codes are comparable only if digests match."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vector: Column) -> Column:
        """Encode a vector as a struct of ``code`` (one byte per subvector) and ``error`` (total squared distance).

        Ties resolve to the lowest centroid index. Returns null for vectors that are not encodable.
        """
        trees = self._trees()

        def encode_batch(vectors: pa.Array) -> pa.Array:
            valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False) & bool(trees)
            codes = np.zeros((len(vectors), len(self.codebooks)), np.uint8)
            errors = np.zeros(len(vectors), np.int64)
            if valid_mask.any():
                for subspace, neighbors in enumerate(
                    map(Gnat.nearest, trees, self._in_parts(vectors.drop_null()))
                ):
                    codes[valid_mask, subspace] = neighbors.entry
                    errors[valid_mask] += neighbors.squared_distance
            packed = pa.Array.from_buffers(
                pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes)]
            )
            fields = [packed.cast(pa.binary()), pa.array(errors)]
            return pa.StructArray.from_arrays(
                fields, ["code", "error"], mask=pa.array(~valid_mask)
            )

        return arrow_udf(encode_batch, "code binary, error long")(
            when(is_encodable(vector), vector)
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a code, in the original scale."""
        codebooks = array_literal(
            (self.codebooks / self.scale).tolist(), "array<array<double>>"
        )
        indices = transform(
            regexp_extract_all(F.hex(code), lit(".."), 0),
            lambda byte: conv(byte, 16, 10),
        )
        return flatten(
            zip_with(
                codebooks,
                indices.cast("array<int>"),
                lambda codebook, i: get(codebook, i),
            )
        )

    def _trees(self) -> list[Gnat]:
        return [Gnat.build(codebook) for codebook in self.codebooks if len(codebook)]

    def _in_parts(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into scaled integer subvectors, indexed by subspace, vector and component."""
        num_subspaces, _, sub_dim = self.codebooks.shape
        if np.any(vectors.value_lengths().to_numpy() != num_subspaces * sub_dim):
            raise ValueError(
                f"these codebooks are for vectors of {num_subspaces * sub_dim} components"
            )
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        limit = (math.isqrt(MAX_SQUARED_DISTANCE // (num_subspaces * sub_dim)) - 1) // 2
        if np.abs(scaled).max(initial=0) > limit:
            raise ValueError(
                f"errors would pass 64 bits for components beyond {limit / self.scale:g}: lower scale"
            )
        return np.ascontiguousarray(
            scaled.reshape(-1, num_subspaces, sub_dim).swapaxes(0, 1), np.int64
        )

    def _refined(self, vectors_df: DataFrame) -> "ProductQuantizer":
        trees, (num_subspaces, num_centroids, sub_dim) = (
            self._trees(),
            self.codebooks.shape,
        )

        def sum_subvectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Each centroid holds its component sums followed by the count of assigned subvectors.
            totals = np.zeros((num_subspaces, num_centroids, sub_dim + 1), np.int64)
            for batch in batches:
                for subspace_totals, tree, points in zip(
                    totals, trees, self._in_parts(batch["vector"])
                ):
                    subspace_totals += _sums_by_entry(
                        points, tree.nearest(points), num_centroids
                    )
            yield pa.record_batch(
                {"place": np.arange(totals.size), "total": totals.ravel()}
            )

        totals_df = (
            vectors_df.mapInArrow(sum_subvectors, "place long, total long")
            .groupBy("place")
            .sum("total")
        )
        totals = np.array([total for _, total in sorted(totals_df.collect())]).reshape(
            num_subspaces, num_centroids, sub_dim + 1
        )
        sums = totals[..., :sub_dim]
        counts = totals[..., sub_dim:]
        return ProductQuantizer(
            np.where(counts > 0, sums // np.maximum(counts, 1), self.codebooks),
            self.scale,
        )


def _sums_by_entry(
    points: np.ndarray, neighbors: NearestNeighbors, num_centroids: int
) -> np.ndarray:
    totals = np.zeros((points.shape[1] + 1, num_centroids), np.int64)
    for total, values in zip(totals, [*points.T, 1]):
        np.add.at(total, neighbors.entry, values)
    return totals.T
