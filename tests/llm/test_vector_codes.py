import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.gnat import Gnat, sqrt_bounds
from tallygrove.llm.queries import embedding_codes
from tallygrove.llm.vector_codes import CodeSettings, ProductQuantizer
from tests.comparing import assert_rows
from tests.llm.made_up import with_conflicting_columns


def vectors(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def reference_product_quantization(rows, settings):
    """Return the codebooks and each row's code and squared error, using brute-force nearest-centroid search."""

    def find_nearest(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    def to_subvectors(vector):
        scaled = [math.floor(settings.scale * x) for x in vector]
        width = len(vector) // settings.parts
        return [scaled[start : start + width] for start in range(0, len(scaled), width)]

    seed_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))[
        : settings.entries
    ]
    codebooks = [
        list(codebook)
        for codebook in zip(*(to_subvectors(row[1]) for row in seed_rows))
    ]
    subvectors_by_row = [to_subvectors(row[1]) for row in rows]
    for _ in range(settings.rounds):
        for codebook, subvectors in zip(codebooks, zip(*subvectors_by_row)):
            assignments = [
                find_nearest(subvector, codebook)[1] for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, assignment in zip(subvectors, assignments)
                    if assignment == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    nearest_by_row = [
        list(zip(*map(find_nearest, subvectors, codebooks)))
        for subvectors in subvectors_by_row
    ]
    return codebooks, [
        (bytes(indices), sum(errors)) for errors, indices in nearest_by_row
    ]


def test_sqrt_bounds_are_exact_beyond_double_precision():
    squares = [
        root * root + offset
        for root in (1, 3, 94_906_267, 2**31 - 1)
        for offset in (-1, 0, 1)
    ]
    lower, upper = sqrt_bounds(np.array(squares))
    assert lower.tolist() == [math.isqrt(square) for square in squares]
    assert upper.tolist() == [
        math.isqrt(square - 1) + 1 if square else 0 for square in squares
    ]


@pytest.mark.parametrize("spread", [1, 3, 2**28])
@pytest.mark.parametrize(("entries", "width"), [(1, 2), (5, 1), (16, 8), (256, 2)])
def test_gnat_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    entries, width, spread
):
    rng = np.random.default_rng(entries)
    codebook, queries = (
        rng.integers(-spread, spread + 1, (num_rows, width))
        for num_rows in (entries, 2000)
    )
    squared_distances = ((queries[:, None] - codebook) ** 2).sum(axis=2)
    result = Gnat.build(codebook).nearest(queries)
    assert result.entry.tolist() == squared_distances.argmin(axis=1).tolist()
    assert result.squared_distance.tolist() == squared_distances.min(axis=1).tolist()


def test_gnat_prunes_most_of_large_codebook():
    rng = np.random.default_rng(1)
    assert (
        Gnat.build(rng.integers(0, 9999, (256, 2)))
        .nearest(rng.integers(0, 9999, (500, 2)))
        .compared.mean()
        < 40
    )


def test_codes_match_reference_on_edge_cases_and_ties(spark):
    rng = random.Random(2)
    settings = CodeSettings(parts=2, entries=5, rounds=3, scale=2)
    valid_rows = [
        (n % 40, [rng.choice([-1.25, -0.1, 0.0, 0.5, 1.0]) for _ in range(4)])
        for n in range(120)
    ]
    valid_rows += [(None, [9.0, -9.0, 0.0, 0.0]), *[(-1, [0.5] * 4)] * 3]
    invalid_vectors = [
        [0.0, 0.0, 0.0, value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = [(-2, vector) for vector in (None, [], *invalid_vectors)]
    source_df = with_conflicting_columns(vectors(spark, valid_rows + invalid_rows))
    quantizer = ProductQuantizer.fit(source_df, settings)
    codebooks, codes = reference_product_quantization(valid_rows, settings)
    assert quantizer.codebooks.tolist() == codebooks
    encoded_df = source_df.select(
        "vec_id", quantizer.encode(col("embedding")).alias("encoded")
    )
    expected = [(row[0], *code) for row, code in zip(valid_rows, codes)] + [
        (-2, None, None)
    ] * len(invalid_rows)
    assert_rows(encoded_df.select("vec_id", "encoded.*"), expected)


def test_round_trip_is_lossless_with_fewer_vectors_than_centroids(spark):
    rows = [(n, [(n * index % 7 - 3) / 4 for index in range(4000)]) for n in range(3)]
    source_df = vectors(spark, rows)
    quantizer = ProductQuantizer.fit(source_df)
    assert quantizer.codebooks.shape == (8, 3, 500)
    assert_rows(
        source_df.select(
            "vec_id", quantizer.decode(quantizer.encode(col("embedding"))["code"])
        ),
        rows,
    )


def test_quantizer_fitted_on_empty_table_encodes_to_null(spark):
    quantizer = ProductQuantizer.fit(vectors(spark, []))
    assert quantizer.digest == hashlib.sha256().hexdigest()
    assert_rows(
        vectors(spark, [(1, [0.0] * 8)]).select(quantizer.encode(col("embedding"))),
        [(None,)],
    )


@pytest.mark.parametrize("unfit", [[[0.0] * 8, [0.0] * 16], [[0.0] * 12], [[1e30] * 8]])
def test_fit_rejects_invalid_dimensions_and_overflowing_values(spark, unfit):
    with pytest.raises(ValueError, match="equal parts|64 bits"):
        ProductQuantizer.fit(vectors(spark, list(enumerate(unfit))))


def test_codes_match_reference_on_sample_embeddings(spark, medium_dir):
    rows = read_corpus_table(spark, medium_dir, "embeddings").collect()
    codebooks, codes = reference_product_quantization(rows, CodeSettings())
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = sum(
        (Counter({row.label: error}) for row, (_, error) in zip(rows, codes)), Counter()
    )
    expected = [
        (row.vec_id, code.hex(), error, error_by_label[row.label], digest)
        for row, (code, error) in zip(rows, codes)
    ]
    assert_rows(embedding_codes(spark, medium_dir), expected)
