"""Exact Jaccard similarity self-join on word shingles: every pair that meets the threshold ends up connected.

Documents with identical shingle sets are deduplicated first. The rest are grouped into *blocks* by size band and
prefix filter group. Each block is split into partitions, and a pair of partitions forms a *tile* processed by one
task. Within a tile, popcounts of bitmap signatures bound each pair's overlap, and only the candidate pairs that pass
are joined to their texts and verified exactly.

Enumerating all similar pairs is quadratic in group size, so the search expands iteratively. Each iteration takes up
to ``fanout`` blocks per document, tiles per partition and candidates per document, skipping pairs that are already
connected. The search stops after an iteration in which these limits excluded nothing.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallygrove.cluster import (
    broadcast_if_small,
    materialize,
    materialize_iteration,
    get_shuffle_partitions,
)
from tallygrove.llm.bitmaps import (
    PAIR_SCHEMA,
    SIGNATURE_SCHEMA,
    are_similar,
    propose_pairs,
    sign_texts,
)
from tallygrove.llm.components import connected_components, with_component_labels
from tallygrove.llm.corpus import semi_join_documents, text_hash, anti_join_documents
from tallygrove.llm.minhash import SimilaritySettings
from tallygrove.llm.prefix_filter import assign_prefix_groups
from tallygrove.operators.joins import Lookup
from tallygrove.operators.ranking import top_per_group

# A member's weight is its shingle count plus MEMBER_WEIGHT, so a partition holds about 500 bitmaps or 25 MB of them.
PARTITION_WEIGHT = 50_000_000
MEMBER_WEIGHT = 100_000
INITIAL_FANOUT = 2
FANOUT_GROWTH_FACTOR = 32

_KEY_COLUMNS = ["doc_id", "text_hash"]
_PAIRS_PER_SALT = 20_000


def join_similar(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    partition_weight: int = PARTITION_WEIGHT,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the smallest id in the connected component. ``n_links`` counts the row's verified edges;
    the search collects only as many edges as it needs to connect all similar documents.

    Words are split on ASCII whitespace, with A to Z lowercased. Texts are never truncated, and one shorter than the
    shingle size forms a single shingle. Null and empty texts have no shingles or edges. Rows with a null id have no
    edges and a null component. Rows that share an id are treated as one document, connected through the edges of any
    of them. The threshold is inclusive. An empty input returns no rows, and other columns are not read.
    ``partition_weight`` bounds memory per task and does not affect the result.
    """
    texts = documents.select(col("doc_id").cast("long"), text_hash(), "text")
    signatures = _compute_signatures(texts, similarity)
    valid_signatures = signatures.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
    set_groups = valid_signatures.groupBy("set_hash").agg(
        F.min("doc_id").alias("other"), F.max("doc_id").alias("last")
    )
    canonical_lookup = Lookup(
        materialize(set_groups.filter("other < last").drop("last")), ["set_hash"]
    )
    duplicates = materialize(
        canonical_lookup.attach(valid_signatures.select("set_hash", *_KEY_COLUMNS))
        .filter("doc_id > other")
        .drop("set_hash")
    )

    deduped_signatures = valid_signatures.join(
        broadcast_if_small(duplicates), _KEY_COLUMNS, "anti"
    )
    deduped_texts = anti_join_documents(texts.filter(isnotnull("doc_id")), duplicates)
    duplicate_edges = duplicates.select(col("doc_id").alias("node"), "other")
    components, edges = _extend_components(
        deduped_texts,
        deduped_signatures,
        duplicate_edges.limit(0),
        similarity,
        partition_weight,
    )
    all_edges = duplicate_edges.union(edges)
    endpoints = all_edges.select(explode(array("node", "other")).alias("doc_id"))
    degrees = materialize(endpoints.groupBy("doc_id").agg(count("*").alias("n_links")))
    labeled = with_component_labels(
        signatures.select("doc_id", "n_shingles"),
        connected_components(components.union(duplicate_edges)),
    )
    with_degrees = labeled.join(broadcast_if_small(degrees), "doc_id", "left").fillna(
        0, ["n_links"]
    )
    return with_degrees.withColumnRenamed("label", "component_id")


def connect_similar(
    texts: DataFrame, components: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Extend ``components`` to connect all similar ``(doc_id, text_hash, text)`` rows. Texts must contain words."""
    return _extend_components(
        texts,
        _compute_signatures(texts, similarity),
        components,
        similarity,
        PARTITION_WEIGHT,
    )[0]


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    return materialize(
        texts.mapInArrow(
            partial(sign_texts, shingle_words=similarity.shingle_words),
            SIGNATURE_SCHEMA,
        )
    )


def _extend_components(
    texts: DataFrame,
    signatures: DataFrame,
    components: DataFrame,
    similarity: SimilaritySettings,
    partition_weight: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the extended ``components`` and the verified edges that were added."""
    sizes = materialize(signatures.select(*_KEY_COLUMNS, "n_shingles").distinct())
    members = _assign_size_bands(
        assign_prefix_groups(texts.select("doc_id", "text"), sizes, similarity),
        similarity.min_percent,
    )
    edges = components.limit(0)
    fanout = INITIAL_FANOUT
    while not (
        members := _filter_active_blocks(with_component_labels(members, components))
    ).isEmpty():
        top_blocks = materialize_iteration(
            top_per_group(members, _KEY_COLUMNS, ["block"], fanout + 1)
        )
        tile_members, all_tiles_covered = _assign_tiles(
            _filter_active_blocks(top_blocks.filter(col("rank") <= fanout)),
            fanout,
            partition_weight,
        )
        candidates = _generate_candidate_pairs(
            tile_members, signatures, similarity, fanout + 1
        )
        pairs = materialize_iteration(
            top_per_group(
                candidates, _KEY_COLUMNS, ["other_hash", "other_id"], fanout + 1
            )
        )
        new_edges = materialize_iteration(
            _verify_pairs(pairs.filter(col("rank") <= fanout), texts, similarity)
        )
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges))
            edges = edges.union(new_edges)
        if (
            all_tiles_covered
            and top_blocks.select("rank")
            .union(pairs.select("rank"))
            .filter(col("rank") > fanout)
            .isEmpty()
        ):
            break
        members = members.drop("label")
        fanout = fanout * FANOUT_GROWTH_FACTOR
    return components, edges


def _assign_size_bands(prefix_groups: DataFrame, percent: int) -> DataFrame:
    """Assign power-of-two size bands. A pair is compared in the band of its smaller set, flagged by ``hosts``."""

    def get_band(size: Column) -> Column:
        return length(F.bin(size))

    size = col("n_shingles")
    min_match_size = expr(f"({percent} * n_shingles + 99) div 100")
    banded = prefix_groups.withColumn(
        "band", explode(sequence(get_band(min_match_size), get_band(size)))
    )
    is_host = ((col("band") == get_band(size)) & (col("reach") >= size)).alias("hosts")
    return banded.select(
        *_KEY_COLUMNS,
        "n_shingles",
        "reach",
        xxhash64("circle", "band").alias("block"),
        is_host,
    )


def _filter_active_blocks(members: DataFrame) -> DataFrame:
    """Keep members that can still match: their block has a ``hosts`` row, multiple labels and compatible sizes."""
    block_stats = members.groupBy("block").agg(
        (bool_or("hosts") & (F.min("label") < F.max("label"))).alias("is_open"),
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    active_members = members.join(
        broadcast_if_small(materialize_iteration(block_stats.filter("is_open"))),
        "block",
    )
    return materialize_iteration(
        active_members.filter(
            "reach >= least_size AND n_shingles <= most_reach"
        ).select(*members.columns)
    )


def _assign_tiles(
    members: DataFrame, fanout: int, partition_weight: int
) -> tuple[DataFrame, bool]:
    """Return each member's tiles, up to ``fanout`` per probe partition, and whether all tiles are covered.

    Two members need no comparison if they share a label or neither has ``hosts`` set. The highest-weight such group
    in a block is ``idle``. The rest form the probe (``seeking``) partitions, each of which is paired with itself,
    the idle partitions and all later probe partitions.
    """
    weighted = members.withColumn("weight", col("n_shingles") + MEMBER_WEIGHT)
    label_weights = weighted.groupBy("block", "label").agg(
        F.sum("weight").alias("weight"),
        expr("sum(if(hosts, 0, weight))").alias("guests"),
    )
    idle_weight = greatest(F.max("weight"), F.sum("guests"))
    layouts = materialize_iteration(
        label_weights.groupBy("block").agg(
            when(
                F.max("weight") >= F.sum("guests"),
                F.max(struct("weight", "label"))["label"],
            ).alias("idle_label"),
            ceil(idle_weight / partition_weight).alias("idle"),
            ceil((F.sum("weight") - idle_weight) / partition_weight).alias("seeking"),
        )
    )
    n_idle = col("idle")
    n_probe = col("seeking")
    probe_id = col("seeker")
    step = col("turn")
    probe_partitions = layouts.filter(n_probe > 0).withColumn(
        "seeker", explode(sequence(lit(0), n_probe - 1))
    )
    steps = explode(
        sequence(lit(0), least(lit(fanout), n_idle + n_probe - probe_id) - 1)
    )
    target_id = when(
        step.between(1, n_idle), n_probe + (probe_id + step) % n_idle
    ).otherwise(probe_id + greatest(step - n_idle, lit(0)))
    partition_pairs = (
        probe_partitions.repartition("block", "seeker")
        .withColumn("turn", steps)
        .withColumn("partner", target_id)
    )
    partition_tiles = partition_pairs.withColumn(
        "part", explode(array_distinct(array("seeker", "partner")))
    ).select(
        "block",
        "part",
        xxhash64("block", "seeker", "partner").alias("tile"),
        (col("part") == probe_id).alias("seeks"),
        (col("part") == col("partner")).alias("sought"),
    )
    member_hash = xxhash64("block", *_KEY_COLUMNS, lit(fanout))
    is_idle = coalesce(col("label") == col("idle_label"), ~col("hosts"))
    partition_id = (
        when(is_idle, n_probe + pmod(member_hash, n_idle))
        .otherwise(pmod(member_hash, n_probe))
        .alias("part")
    )
    partitioned = members.join(broadcast_if_small(layouts), "block").select(
        *members.columns, partition_id
    )
    return (
        partitioned.join(partition_tiles, ["block", "part"]),
        layouts.filter(n_idle + n_probe > fanout).isEmpty(),
    )


def _generate_candidate_pairs(
    tile_members: DataFrame,
    signatures: DataFrame,
    similarity: SimilaritySettings,
    per_member: int,
) -> DataFrame:
    assignments = materialize_iteration(
        tile_members.select(
            "tile", *_KEY_COLUMNS, "label", "n_shingles", "reach", "seeks", "sought"
        )
    )
    with_bitmaps = (
        signatures.select(*_KEY_COLUMNS, "bitmap")
        .dropDuplicates(_KEY_COLUMNS)
        .join(broadcast_if_small(assignments), _KEY_COLUMNS)
    )
    tiles = with_bitmaps.repartition(
        get_shuffle_partitions(tile_members.sparkSession), "tile"
    ).sortWithinPartitions("tile", *_KEY_COLUMNS)
    generate_pairs = partial(
        propose_pairs, percent=similarity.min_percent, per_member=per_member
    )
    return tiles.mapInArrow(generate_pairs, PAIR_SCHEMA).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return distinct ``(node, other)`` edges for the pairs whose full shingle sets meet the threshold."""

    def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return are_similar(left_texts, right_texts, similarity)

    keys_by_text_column = {
        "own_text": _KEY_COLUMNS,
        "other_text": ["other_id", "other_hash"],
    }
    doc_keys = materialize_iteration(
        pairs.select(*_KEY_COLUMNS)
        .union(pairs.select(*keys_by_text_column["other_text"]))
        .distinct()
    )
    lookup = Lookup(
        materialize(semi_join_documents(texts, doc_keys).dropDuplicates(_KEY_COLUMNS)),
        _KEY_COLUMNS,
        _PAIRS_PER_SALT,
    )
    pairs = pairs.repartition(get_shuffle_partitions(pairs.sparkSession), *_KEY_COLUMNS)
    for text_column, join_keys in keys_by_text_column.items():
        pairs = lookup.fetch(
            pairs, dict(zip(_KEY_COLUMNS, map(col, join_keys))), "text", text_column
        )
    similar_pairs = pairs.filter(arrow_udf(verify, "boolean")(*keys_by_text_column))
    endpoints = greatest("doc_id", "other_id").alias("node"), least(
        "doc_id", "other_id"
    ).alias("other")
    return similar_pairs.select(*endpoints).distinct()
