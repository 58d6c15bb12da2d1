"""Cluster near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are linked, and the minimum id becomes their representative.
2. Each bucket emits one edge from every member to its minimum id, the centre. A document therefore
   has at most one edge per band, regardless of bucket size. Edges are verified on the full sets.
3. Two members can be similar even if neither is similar to the centre. If a star's members still
   span several components, those outside the largest (the unmatched members) are compared with all
   the others. This runs in bounded-size tiles, which return only the edges needed to connect them.

Bucket sizes are not capped. Only step 3 can be superlinear: it costs O(unmatched * members) in a
star whose members are all close to the threshold.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.components import connected_components
from wagebasket.llm.minhash import shingles, minhash_sketch
from wagebasket.llm.overlaps import find_spanning_edges
from wagebasket.llm.scratch import Scratch
from wagebasket.operators.joins import size_aware_join, salted_join
from wagebasket.sources.workspace import checkpoint

NUM_BINS = 256
# Probability that two sets exactly at the threshold share no bucket. It drops quickly above that.
MAX_FALSE_NEGATIVE_RATE = 1e-4
# Approximate number of shingles per block of a star. Each member adds a fixed overhead, which also
# bounds the number of members per block.
BLOCK_SHINGLES = 1 << 18
MEMBER_SHINGLES = 1 << 9


def find_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Documents are linked if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``percent``. The component id is the minimum id in the connected component, and that document is
    kept. Words are split on ASCII whitespace, with A to Z lowercased. Shingles are compared by
    64-bit hash. Texts are never truncated, and a text with too few words is a single shingle.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are
    kept with a null component. Rows that share an id are treated as one document, linked through
    any of their texts. Empty input returns no rows, and other columns are ignored.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be at least 1, and percent between 1 and 100")
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketched = texts.select(
            "id",
            minhash_sketch("text", words, *choose_lsh_bands(percent)).alias("sketch"),
        )
        all_sketches = scratch.store(sketched.select("id", "sketch.*"))
        sketches = all_sketches.filter(
            F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        )
        duplicate_fingerprints = scratch.store(
            _min_id_per_duplicate_key(sketches, "fingerprint", "original")
        )
        sketches = sketches.join(duplicate_fingerprints, "fingerprint", "left")
        duplicate_edges = sketches.filter(F.col("id") > F.col("original")).select(
            "id", "original"
        )
        representatives = sketches.filter(F.col("id") == F.coalesce("original", "id"))

        members = representatives.select("id", F.explode("buckets").alias("bucket"))
        centres = scratch.store(_min_id_per_duplicate_key(members, "bucket", "centre"))
        star_edges = members.join(centres, "bucket").filter(
            F.col("id") != F.col("centre")
        )
        star_edges = scratch.store(star_edges.select("id", "centre").distinct())

        shingle_sets = scratch.store(_build_shingle_sets(star_edges, texts, words))
        components = connected_components(
            _verify_candidate_edges(star_edges, shingle_sets, percent), scratch
        )
        tiles = _build_unmatched_tiles(
            star_edges, components, shingle_sets, block_shingles, scratch
        )
        edges = components.union(_find_edges_in_tiles(tiles, percent)).union(
            duplicate_edges
        )
        labelled = _with_component_id(
            all_sketches, connected_components(edges, scratch)
        )
        is_kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
        return checkpoint(
            labelled.select(
                F.col("id").alias(id_column), "n_shingles", "component_id", is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null
    id are kept.
    """
    components = find_near_duplicates(docs, words, percent, id_column, text_column)
    duplicate_ids = components.filter(~F.col("kept")).select(
        F.col(id_column).alias("id")
    )
    docs_with_id = docs.filter(F.col(id_column).isNotNull())
    keyed_docs = docs_with_id.select(
        F.col(id_column).alias("id"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("id").orderBy(
        F.col("row")[text_column].asc_nulls_last()
    )
    first_per_id = keyed_docs.withColumn(
        "turn", F.row_number().over(dedup_window)
    ).filter(F.col("turn") == 1)
    deduplicated = first_per_id.join(duplicate_ids, "id", "left_anti").select("row.*")
    return deduplicated.union(docs.filter(F.col(id_column).isNull()))


def choose_lsh_bands(percent: int) -> tuple[int, int]:
    """Return the most selective ``(bands, bins per band)`` within the false negative limit."""
    bandings = [(NUM_BINS // bins, bins) for bins in range(NUM_BINS, 0, -1)]
    valid_bandings = (
        banding
        for banding in bandings
        if (1 - (percent / 100) ** banding[1]) ** banding[0] <= MAX_FALSE_NEGATIVE_RATE
    )
    return next(valid_bandings, bandings[-1])


def _min_id_per_duplicate_key(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Return the minimum id for each key that has more than one distinct id."""
    id_bounds = df.groupBy(key).agg(
        F.min("id").alias(output_column), F.max("id").alias("greatest")
    )
    return id_bounds.filter(F.col(output_column) < F.col("greatest")).drop("greatest")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "id"), "id", "left")
    return labelled.withColumn("component_id", F.coalesce("root", "id"))


def _build_shingle_sets(
    star_edges: DataFrame, texts: DataFrame, words: int
) -> DataFrame:
    """Recompute the full shingle sets of candidates, which is cheaper than storing every set."""
    candidate_ids = star_edges.select(
        F.explode(F.array("id", "centre")).alias("id")
    ).distinct()
    candidate_texts = size_aware_join(texts, candidate_ids, ["id"], "left_semi")
    shingle_sets = candidate_texts.distinct().select(
        "id", shingles("text", words).alias("shingles")
    )
    return shingle_sets.withColumn("size", F.size("shingles").cast("long"))


def _verify_candidate_edges(
    star_edges: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    centre_sets = shingle_sets.toDF("centre", "centre_shingles", "centre_size")
    edges = salted_join(star_edges, centre_sets, ["centre"]).join(shingle_sets, "id")
    intersection_size = F.size(F.array_intersect("shingles", "centre_shingles")).cast(
        "long"
    )
    is_similar = (100 + percent) * intersection_size >= percent * (
        F.col("size") + F.col("centre_size")
    )
    return edges.filter(is_similar).select("id", "centre")


def _build_unmatched_tiles(
    star_edges: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    block_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Replicate members of multi-component stars into tiles that pair unmatched members with the rest.

    A star's unmatched members fill its first blocks, and its largest component fills the others. A
    tile is a pair of blocks, at least one of which holds unmatched members.
    """
    members = _with_component_id(star_edges, components).join(
        shingle_sets.select("id", "size"), "id"
    )
    members = scratch.store(members.drop("root"))
    component_loads = members.groupBy("centre", "component_id").agg(
        F.sum(F.col("size") + MEMBER_SHINGLES).alias("load"),
        F.count("*").alias("members"),
    )
    largest = F.max(F.struct("load", "members", "component_id"))

    def count_blocks(load: Column, member_count: Column) -> Column:
        return F.least(F.ceil(load / block_shingles), member_count)

    layouts = component_loads.groupBy("centre").agg(
        largest["component_id"].alias("main"),
        count_blocks(largest["load"], largest["members"]).alias("main_blocks"),
        count_blocks(
            F.sum("load") - largest["load"], F.sum("members") - largest["members"]
        ).alias("strays"),
    )
    layouts = scratch.store(layouts.filter(F.col("strays") > 0))

    num_unmatched_blocks = F.col("strays")
    is_unmatched = F.col("component_id") != F.col("main")
    block = F.when(
        is_unmatched, F.pmod(F.xxhash64("id"), num_unmatched_blocks)
    ).otherwise(num_unmatched_blocks + F.pmod(F.xxhash64("id"), "main_blocks"))
    num_partner_blocks = F.when(
        is_unmatched, num_unmatched_blocks + F.col("main_blocks")
    ).otherwise(num_unmatched_blocks)
    partner_block = F.explode(
        F.array_remove(F.sequence(F.lit(0), num_partner_blocks - 1), block)
    )
    replicated = members.join(layouts, "centre").withColumn("partner", partner_block)
    tile_key = F.struct(
        "centre", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return replicated.select("id", "component_id", tile_key.alias("tile")).join(
        shingle_sets, "id"
    )


def _find_edges_in_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = tile["shingles"].combine_chunks()
        return find_spanning_edges(
            tile["component_id"].to_numpy(), shingle_sets, percent
        )

    return tiles.groupBy("tile").applyInArrow(find_tile_edges, "a bigint, b bigint")
