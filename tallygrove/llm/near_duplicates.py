"""Near-duplicate clustering: MinHash LSH generates candidates, odd sketches prune them, and exact Jaccard verifies them.

Documents are first deduplicated by shingle set. The rest are compared in *tiles*: blocks of a few dozen documents
from one LSH bucket. Each task emits only the edges that merge two components. The full list of pairs is never
built, and no bucket is capped. There are three passes, and each skips pairs that are already connected:

1. the first few bands, which find most edges while shuffling little text; large buckets are split into random tiles;
2. the buckets of the remaining bands that fit in one tile;
3. the large buckets that still span several components, whose members go through the exact join in ``jaccard_join``.

Pages that share a template create large buckets without meeting the similarity threshold. The exact join starts
from each page's rarest shingles, so the template generates no candidates and the cost is linear in the page count.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnotnull,
    min_by,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from tallygrove.cluster import broadcast_if_small, materialize
from tallygrove.llm.components import connected_components, with_component_labels
from tallygrove.llm.corpus import semi_join_documents, text_hash, anti_join_documents
from tallygrove.llm.jaccard_join import connect_similar
from tallygrove.llm.minhash import (
    EDGE_SCHEMA,
    SKETCH_SCHEMA,
    SimilaritySettings,
    link_tiles,
    sketch_texts,
)

# A member's weight is its shingle count plus MEMBER_WEIGHT, so a tile holds about 30 short texts or a million shingles.
TILE_WEIGHT = 1_000_000
MEMBER_WEIGHT = 30_000
INITIAL_BANDS = 4

_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` (its component's minimum id).

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle yields one
    shingle. Null or empty texts have no shingles and never match. Rows with a null id never match either, and get
    a null component. Rows that share an id are treated as one node with the edges of all those rows.
    Texts are never truncated, and empty input returns no rows.
    ``tile_weight`` bounds per-task memory and does not affect the result.
    """
    texts = documents.select(col("doc_id").cast("long"), text_hash(), "text")
    sketches = materialize(
        texts.mapInArrow(partial(sketch_texts, similarity=similarity), SKETCH_SCHEMA)
    )
    eligible = sketches.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
    representative = F.min(
        struct(*_KEY_COLUMNS, "n_shingles", "sketch", "buckets")
    ).alias("first")
    distinct_sets = eligible.groupBy("set_hash").agg(
        representative, count("*").alias("copies")
    )
    representatives = materialize(distinct_sets.select("set_hash", "copies", "first.*"))
    duplicated_sets = representatives.filter(col("copies") > 1).select(
        "set_hash", col("doc_id").alias("other")
    )
    duplicate_edges = eligible.join(
        broadcast_if_small(duplicated_sets), "set_hash"
    ).select(col("doc_id").alias("node"), "other")

    components = connected_components(
        _find_near_duplicate_edges(
            texts, representatives, similarity, tile_weight
        ).union(duplicate_edges)
    )
    return with_component_labels(sketches, components).select(
        *_KEY_COLUMNS, "n_shingles", col("label").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the minimum-id document of each component. Of rows with the same id and text, keep the first in JSON order."""
    clustered = find_near_duplicates(documents, similarity)
    is_representative = col("doc_id").eqNullSafe(col("component_id")).alias("is_first")
    duplicate_keys = materialize(
        clustered.groupBy(*_KEY_COLUMNS, is_representative)
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    exact_duplicates = semi_join_documents(documents, duplicate_keys.filter("is_first"))
    grouped = exact_duplicates.select(
        "doc_id", text_hash(), struct("*").alias("row")
    ).groupBy(*_KEY_COLUMNS)
    deduplicated = grouped.agg(min_by("row", to_json("row")).alias("row")).select(
        "row.*"
    )
    return anti_join_documents(documents, duplicate_keys).union(deduplicated)


def _find_near_duplicate_edges(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: SimilaritySettings,
    tile_weight: int,
) -> DataFrame:
    """Return edges that connect all similar ``representatives``."""
    members = _find_bucket_collisions(representatives, tile_weight)
    candidate_keys = broadcast_if_small(
        materialize(members.select(*_KEY_COLUMNS).distinct())
    )
    sketches = broadcast_if_small(
        materialize(
            representatives.join(candidate_keys, _KEY_COLUMNS, "semi").select(
                *_KEY_COLUMNS, "sketch"
            )
        )
    )
    candidates = materialize(
        texts.join(sketches, _KEY_COLUMNS).dropDuplicates(_KEY_COLUMNS)
    )

    def find_tile_edges(tiles: DataFrame) -> DataFrame:
        assignments = broadcast_if_small(
            materialize(tiles.select(*_KEY_COLUMNS, "tile", "label"))
        )
        partitioned = (
            candidates.join(assignments, _KEY_COLUMNS)
            .repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
        )
        return partitioned.mapInArrow(
            partial(link_tiles, similarity=similarity), EDGE_SCHEMA
        )

    is_initial_band = col("band") < INITIAL_BANDS
    components = connected_components(
        find_tile_edges(
            _assign_random_tiles(
                members.filter(is_initial_band).withColumn("label", col("doc_id"))
            )
        )
    )
    is_large = col("parts") > 1
    remaining_tiles = _assign_random_tiles(
        with_component_labels(members.filter(~is_initial_band & ~is_large), components)
    )
    components = connected_components(
        components.union(find_tile_edges(remaining_tiles))
    )
    unresolved_keys = materialize(
        _filter_multi_label_buckets(
            with_component_labels(members.filter(is_large), components)
        )
    )
    if unresolved_keys.isEmpty():
        return components
    return connect_similar(
        materialize(semi_join_documents(candidates, unresolved_keys).drop("sketch")),
        components,
        similarity,
    )


def _find_bucket_collisions(representatives: DataFrame, tile_weight: int) -> DataFrame:
    """Return a row per member of each bucket with at least two documents. ``parts`` is the bucket's tile count."""
    weight = (col("n_shingles") + MEMBER_WEIGHT).alias("weight")
    members = representatives.select(
        *_KEY_COLUMNS, weight, posexplode("buckets").alias("band", "bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("n"), ceil(F.sum("weight") / tile_weight).alias("parts")
    )
    shared_buckets = materialize(bucket_sizes.filter(col("n") > 1).drop("n"))
    return materialize(members.join(broadcast_if_small(shared_buckets), "bucket"))


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into tiles, dropping tiles whose members all have the same label."""
    tiled = members.withColumn(
        "tile",
        xxhash64("bucket", pmod(xxhash64("bucket", *_KEY_COLUMNS), col("parts"))),
    )
    tile_window = Window.partitionBy("tile")
    return tiled.withColumn(
        "mixed", F.min("label").over(tile_window) != F.max("label").over(tile_window)
    ).filter("mixed")


def _filter_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Return the distinct keys of documents in buckets with more than one label."""
    multi_label_buckets = (
        members.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    return (
        members.join(
            broadcast_if_small(materialize(multi_label_buckets)), "bucket", "semi"
        )
        .select(*_KEY_COLUMNS)
        .distinct()
    )
