"""Cluster a corpus into near-duplicate classes without materializing all pairs within a group.

Exact duplicates are first reduced to one representative. Overlapping locality-sensitive hashing (LSH) buckets are
then grouped into bundles, so that each text is shuffled about once rather than once per band. A task verifies one
tile (up to two blocks) of a bundle and returns only the class merges. A bundle that exceeds one task's memory, or
would skew the workload, is split into blocks and verified in two passes:

1. Compare every block with the first block. This connects a group of close duplicates in linear work.
2. Compare the texts still outside the bundle's largest class with all blocks, so that no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.corpus import (
    semi_join_documents,
    select_arrow_texts,
    anti_join_documents,
)
from tillwise.llm.near_duplicates.similarity import SimilarityConfig
from tillwise.llm.words import split_batches
from tillwise.operators.joins import salted_join
from tillwise.sources.storage import truncate_lineage

# Approximate maximum block size; a tile holds two blocks. The per-text overhead also bounds the number of texts.
BLOCK_BYTES = 1 << 20
_OVERHEAD_BYTES = 512
# Blocks are shrunk to increase parallelism, but below this many texts a tile costs more to set up than to verify.
_MIN_TEXTS_PER_BLOCK = 32


def find_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` (lowest id in its class) and ``n_rows`` (rows per id).

    Two texts are linked if they are identical, or share an LSH band and their exact similarity meets the threshold.
    Classes are the connected components, and don't depend on ``block_bytes`` or the partitioning. Words are
    lowercased alphanumeric runs; texts without words are linked only to identical texts, and null is treated as empty.
    Rows with a null ``doc_id`` are dropped, rows with the same id count as one document, and other columns are ignored.
    """
    texts = select_arrow_texts(docs).filter(F.col("doc_id").isNotNull())
    signatures = truncate_lineage(_compute_signatures(texts, config))
    exact_dups = (
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    with_first_id = salted_join(signatures, exact_dups.drop("n"), ["digest"], "left")
    signatures = truncate_lineage(
        with_first_id.withColumn("node", F.coalesce("first", "doc_id")).drop("first")
    )
    representatives = signatures.filter("doc_id = node")

    members = truncate_lineage(_bundle_buckets(representatives))
    candidates = truncate_lineage(
        _with_buckets(semi_join_documents(texts, members), representatives)
    )
    large_bundles = truncate_lineage(_find_large_bundles(members, block_bytes))
    roots = connected_components(
        _verify(_build_initial_tiles(members, large_bundles), candidates, config)
    )
    if not large_bundles.isEmpty():
        tiles = _build_remaining_tiles(
            salted_join(members, large_bundles, ["bundle"], "semi"), roots, block_bytes
        )
        roots = connected_components(
            roots.unionByName(_verify(tiles, candidates, config))
        )

    with_roots = salted_join(
        signatures.select("doc_id", "node"), roots, ["node"], "left"
    )
    class_id = F.min(F.coalesce("root", "node")).alias("class_id")
    return with_roots.groupBy("doc_id").agg(class_id, F.count("*").alias("n_rows"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class, with the lowest id. All columns, and rows with a null ``doc_id``, are preserved."""
    duplicates = truncate_lineage(
        find_duplicate_classes(docs, config).filter("doc_id != class_id OR n_rows > 1")
    )
    unique_docs = anti_join_documents(docs, duplicates)
    repeated_ids = duplicates.filter("doc_id = class_id")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            semi_join_documents(docs, repeated_ids).dropDuplicates(["doc_id"])
        )
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.drop_columns("text").append_column(
                "buckets", config.buckets(batch["text"])
            )

    with_metadata = texts.withColumns(
        {"digest": _text_digest(), "size": F.octet_length("text")}
    )
    return with_metadata.mapInArrow(
        compute_buckets, "doc_id bigint, digest binary, size int, buckets array<bigint>"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _with_buckets(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Join each distinct row of ``texts`` to its LSH buckets. Joining on id alone would fan out on duplicate ids."""
    join_keys = ["doc_id", "digest"]
    deduped = texts.withColumn("digest", _text_digest()).dropDuplicates(join_keys)
    return deduped.join(
        signatures.select(*join_keys, "buckets").dropDuplicates(join_keys), join_keys
    ).drop("digest")


def _bundle_buckets(representatives: DataFrame) -> DataFrame:
    """Return (bundle, doc_id, size) rows such that any two texts that share a bucket also share a bundle.

    A bucket's leader is its lowest id, and a leader's buckets are assigned to the lowest leader of any of their texts.
    Propagating labels by only one hop prevents a chain of random collisions from growing into one huge bundle.
    """
    exploded = representatives.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    buckets = exploded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    doc_leaders = (
        salted_join(exploded, buckets.filter("leader < last"), ["bucket"])
        .select("doc_id", "size", "leader")
        .distinct()
    )
    doc_leaders = truncate_lineage(
        doc_leaders.withColumn(
            "lowest", F.min("leader").over(Window.partitionBy("doc_id"))
        )
    )
    bundles = doc_leaders.groupBy("leader").agg(F.min("lowest").alias("bundle"))
    return (
        salted_join(doc_leaders, bundles, ["leader"])
        .select("bundle", "doc_id", "size")
        .distinct()
    )


def _find_large_bundles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the bundles that need multiple blocks, with ``n_blocks``. First-pass cost scales with the text count."""
    n_blocks = _required_block_count(
        F.col("size"),
        F.col("n_texts"),
        block_bytes,
        members.count() // _get_shuffle_partitions(members),
    )
    return (
        _aggregate_sizes(members, "bundle")
        .select("bundle", n_blocks.alias("n_blocks"))
        .filter("n_blocks > 1")
    )


def _build_initial_tiles(members: DataFrame, large_bundles: DataFrame) -> DataFrame:
    with_n_blocks = salted_join(members, large_bundles, ["bundle"], "left").fillna(
        1, "n_blocks"
    )
    block = F.pmod(F.xxhash64("doc_id"), "n_blocks")
    return _assign_tiles(
        with_n_blocks.withColumns(
            {"class_id": F.col("doc_id"), "block": block, "n_hubs": F.lit(1)}
        )
    )


def _build_remaining_tiles(
    members: DataFrame, roots: DataFrame, block_bytes: int
) -> DataFrame:
    """Build the second-pass tiles, whose cost scales with the number of pairs with a text outside the largest class.

    Square tiles sized to one task's share of those pairs minimize text replication (Okcan and Riedewald, 2011).
    """
    with_roots = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_classes = truncate_lineage(
        with_roots.select(
            "bundle", "doc_id", "size", F.coalesce("root", "doc_id").alias("class_id")
        )
    )
    largest = F.max(F.struct("size", "class_id", "n_texts"))
    others = F.struct(
        *((F.sum(name) - largest[name]).alias(name) for name in ("size", "n_texts"))
    )
    classes = _aggregate_sizes(with_classes, "bundle", "class_id")
    bundles = (
        classes.groupBy("bundle")
        .agg(largest.alias("inside"), others.alias("outside"))
        .filter("outside.size > 0")
    )

    n_pairs = bundles.selectExpr(
        "sum(double(outside.n_texts) * (inside.n_texts + outside.n_texts / 2))"
    ).first()[0]
    tile_side = math.isqrt(int(n_pairs or 0) // _get_shuffle_partitions(members))
    n_hubs, n_inside = (
        _required_block_count(
            F.col(f"{part}.size"), F.col(f"{part}.n_texts"), block_bytes, tile_side
        )
        for part in ("outside", "inside")
    )
    block_counts = bundles.select("bundle", "inside.class_id", n_hubs, n_inside).toDF(
        "bundle", "largest", "n_hubs", "n_inside"
    )
    unresolved = salted_join(with_classes, block_counts, ["bundle"])
    block = "if(class_id = largest, n_hubs + pmod(xxhash64(doc_id), n_inside), pmod(xxhash64(doc_id), n_hubs))"
    return _assign_tiles(
        unresolved.withColumns(
            {"block": F.expr(block), "n_blocks": F.expr("n_hubs + n_inside")}
        )
    )


def _aggregate_sizes(members: DataFrame, *keys: str) -> DataFrame:
    size = F.sum(F.col("size") + _OVERHEAD_BYTES)
    return members.groupBy(*keys).agg(size.alias("size"), F.count("*").alias("n_texts"))


def _required_block_count(
    size: Column, n_texts: Column, block_bytes: int, texts_per_block: int
) -> Column:
    """Return the number of blocks needed to keep the average block within both the byte and text count limits."""
    return F.greatest(
        F.ceil(size / block_bytes),
        F.ceil(n_texts / max(texts_per_block, _MIN_TEXTS_PER_BLOCK)),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_tiles(block_members: DataFrame) -> DataFrame:
    """Assign texts to tiles so that each of a bundle's first ``n_hubs`` blocks is paired with every other block."""
    partners = F.expr("explode(sequence(0, if(block < n_hubs, n_blocks, n_hubs) - 1))")
    paired = block_members.withColumn("partner", partners).filter(
        "partner != block OR n_blocks = 1"
    )
    tile = "least(block, partner) * n_blocks + greatest(block, partner) AS tile"
    return paired.selectExpr("bundle", tile, "doc_id", "class_id")


def _verify(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify each tile's candidates and return an edge from each merged class (``node``) to its new one (``root``)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_ids = tile["class_id"].to_numpy()
        buckets = (
            tile["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, config.bands)
        )
        new_ids = config.merge_classes(tile["text"].combine_chunks(), buckets, old_ids)
        nodes, first_indices = np.unique(old_ids[old_ids != new_ids], return_index=True)
        return pa.table(
            {"node": nodes, "root": new_ids[old_ids != new_ids][first_indices]}
        )

    tiled_texts = tiles.join(candidates.filter(F.size("buckets") > 0), "doc_id")
    return tiled_texts.groupBy("bundle", "tile").applyInArrow(
        verify_tile, "node bigint, root bigint"
    )
