"""Detect exact and near-exact benchmark contamination in training texts using spaced-seed hashing.

A mask such as ``1111101`` hashes the words at its 1 positions and ignores the rest. Both sides are hashed with the same
few masks and joined on the hash, then the words around each hit are compared. The masks guarantee a hit for every
overlap within the mismatch tolerance (lossless filtering; Kucherov, Noé and Roytberg, 2005).

A small benchmark is broadcast and joined map-side to avoid a shuffle. For a larger one, Spark joins the hashes and
tasks compare each text with only its candidate items; no items are collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    chunk_by_size,
    expand_ranges,
)
from tillwise.llm.bloom import BloomFilter
from tillwise.llm.corpus import select_arrow_texts, anti_join_documents
from tillwise.llm.words import CHUNK_BYTES, TokenizedTexts, split_batches, plain_words
from tillwise.operators.joins import lookup_join, salted_join
from tillwise.sources.storage import truncate_lineage

OVERLAP_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, item_first_word bigint, n_words bigint, n_replaced bigint"
# Maximum bytes of benchmark text to broadcast, and the approximate limit on how much is compared with one text at once.
# The broadcast index is about ten times the size of the text.
PART_BYTES = 8 << 20
# Maximum number of seed hits, or word pairs, that a task holds in memory at once.
_CHUNK_SIZE = 1 << 19


@dataclass(frozen=True)
class SeedConfig:
    """Spaced-seed settings. An overlap is ``window`` consecutive item words with at most ``max_replaced`` mismatches.

    Items shorter than the window must match exactly and in full. Items with fewer than ``min_words`` words are ignored,
    as such phrases are too common to indicate contamination. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    max_replaced: int = 2
    min_words: int = 7
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for replaced in itertools.combinations(range(self.window), self.max_replaced):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError("no mask fits into the shortest items")

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SeedConfig = SeedConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one ``OVERLAP_SCHEMA`` row per maximal span of matching windows between a document and a benchmark item.

    Words are lowercased alphanumeric tokens, indexed from 0. A span starts and ends on a matching word.
    The corpus is scanned once, or twice if the benchmark exceeds ``part_bytes``; the result is the same.
    Null and empty texts never match. Null ids are reported as null, duplicate rows in either table count once,
    and other columns are ignored.
    """
    texts = select_arrow_texts(docs)
    items = (
        select_arrow_texts(benchmark, "item_id")
        .distinct()
        .withColumn("size", F.octet_length("text") + 16)
    )
    n_parts = math.ceil((items.agg(F.sum("size")).first()[0] or 0) / part_bytes)
    if n_parts > 1:
        return _verify(
            _find_candidate_texts(texts, items, config, n_parts), config
        ).distinct()
    return _search_index(texts, _ItemIndex(items.toArrow(), config)).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop documents that overlap a benchmark item. All columns, and rows with a null ``doc_id``, are preserved."""
    return anti_join_documents(
        docs, find_overlaps(docs, benchmark, config).select("doc_id").distinct()
    )


def _find_candidate_texts(
    texts: DataFrame, items: DataFrame, config: SeedConfig, n_parts: int
) -> DataFrame:
    """Return texts that share a seed with any item, with those items as ``hits`` and the row's ``size`` in bytes.

    Each hit holds an item and its ``shifts``, the candidate start offsets in the text. To limit row size, the benchmark
    is hashed into ``n_parts`` buckets and a text gets one row per bucket it hits. Both sides are keyed by a hash of id
    and text, because ids may be null or duplicated.
    """
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    items = truncate_lineage(items.withColumn("key", F.xxhash64("item_id", "text")))
    item_seeds = truncate_lineage(
        _compute_seed_hashes(items, config).toDF("item", "item_start", "hash")
    )
    text_seeds = truncate_lineage(
        _compute_seed_hashes(texts, config, BloomFilter(item_seeds))
    )
    alignments = (
        salted_join(text_seeds, item_seeds, ["hash"])
        .selectExpr("key", "item", "start - item_start AS shift")
        .distinct()
    )
    pairs = truncate_lineage(
        alignments.groupBy("key", "item").agg(F.collect_list("shift").alias("shifts"))
    )
    pairs_with_items = salted_join(
        pairs, items.withColumnRenamed("key", "item"), ["item"]
    )
    bucketed_hits = pairs_with_items.groupBy("key", F.pmod("item", F.lit(n_parts))).agg(
        F.collect_list(F.struct("item_id", "text", "shifts")).alias("hits"),
        F.sum(F.col("size") + 8 * F.size("shifts")).alias("size"),
    )
    candidates = lookup_join(
        texts, truncate_lineage(pairs.select("key").distinct()), ["key"], "semi"
    ).join(bucketed_hits, "key")
    return candidates.selectExpr(
        "doc_id", "text", "hits", "size + octet_length(text) AS size"
    )


def _compute_seed_hashes(
    texts: DataFrame, config: SeedConfig, bloom_filter: BloomFilter | None = None
) -> DataFrame:
    """Return each seed's text ``key``, ``start`` and ``hash``, optionally prefiltered by ``bloom_filter``."""

    def hash_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = plain_words(batch["text"])
            for offsets in config.offsets:
                counts = np.maximum(words.counts - offsets[-1], 0) * (
                    words.counts >= config.min_words
                )
                text_indices, starts = expand_ranges(words.bounds[:-1], counts)
                hashes = words.grams(offsets)[starts]
                selected = (
                    bloom_filter.may_hold(hashes) if bloom_filter else slice(None)
                )
                keys = batch["key"].take(text_indices[selected])
                positions = starts[selected] - words.bounds[text_indices[selected]]
                yield pa.record_batch(
                    {
                        "key": keys,
                        "start": positions,
                        "hash": hashes[selected].view(np.int64),
                    }
                )

    return texts.select("key", "text").mapInArrow(
        hash_seeds, "key bigint, start bigint, hash bigint"
    )


def _verify(texts: DataFrame, config: SeedConfig) -> DataFrame:
    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in chunk_by_size(input_batch["size"].to_numpy(), CHUNK_BYTES)
        ):
            hits = pa.Table.from_struct_array(batch["hits"].flatten())
            shifts = hits["shifts"].combine_chunks()
            item_indices = _parent_indices(shifts)
            alignments = np.column_stack(
                [
                    _parent_indices(batch["hits"])[item_indices],
                    item_indices,
                    shifts.flatten().to_numpy(),
                ]
            )
            yield from _TokenizedItems(hits, config).overlaps_at(
                batch, plain_words(batch["text"]), alignments
            )

    return truncate_lineage(texts.mapInArrow(verify_batches, OVERLAP_SCHEMA))


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _search_index(texts: DataFrame, index: _ItemIndex) -> DataFrame:
    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from index.overlaps(batch)

    # Spark broadcasts the index with the closure; truncating the lineage drops the last reference to it.
    return truncate_lineage(texts.mapInArrow(search_batches, OVERLAP_SCHEMA))


class _TokenizedItems:
    """Tokenized benchmark items to compare with texts."""

    def __init__(self, items: pa.Table, config: SeedConfig):
        self._seeds = config
        self._ids = items["item_id"].combine_chunks()
        self._items = plain_words(items["text"].combine_chunks())

    def overlaps_at(
        self, batch: pa.RecordBatch, words: TokenizedTexts, alignments: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield a batch's overlaps at the given (text index, item index, item start offset in the text) alignments."""
        for chunk in chunk_by_size(self._items.counts[alignments[:, 1]], _CHUNK_SIZE):
            text_indices, item_indices, *span_columns = self._compare(
                words, *alignments[chunk].T
            )
            column_names = ("first_word", "item_first_word", "n_words", "n_replaced")
            id_columns = {
                "doc_id": batch["doc_id"].take(text_indices),
                "item_id": self._ids.take(item_indices),
            }
            yield pa.record_batch(id_columns | dict(zip(column_names, span_columns)))

    def _compare(
        self,
        words: TokenizedTexts,
        texts: np.ndarray,
        items: np.ndarray,
        shifts: np.ndarray,
    ) -> list[np.ndarray]:
        """Compare each aligned item and text word by word, merging windows within the mismatch tolerance into spans."""
        lengths = self._items.counts[items]
        item_starts = np.maximum(-shifts, 0)
        item_ends = np.minimum(lengths, words.counts[texts] - shifts)
        pair_indices, positions = expand_ranges(item_starts, item_ends - item_starts)
        item_hashes = self._items.hashes[
            self._items.bounds[items][pair_indices] + positions
        ]
        is_mismatch = (
            words.hashes[(words.bounds[texts] + shifts)[pair_indices] + positions]
            != item_hashes
        )
        mismatch_cumsum = counts_to_offsets(is_mismatch)

        widths = np.minimum(lengths, self._seeds.window)[pair_indices]
        starts = np.flatnonzero(positions + widths <= item_ends[pair_indices])
        stops = starts + widths[starts]
        within_tolerance = mismatch_cumsum[stops] - mismatch_cumsum[
            starts
        ] <= self._seeds.max_replaced * (widths[starts] == self._seeds.window)
        start_counts, stop_counts = (
            np.bincount(edges[within_tolerance], minlength=len(mismatch_cumsum))
            for edges in (starts, stops)
        )
        is_covered = np.cumsum(start_counts - stop_counts)[:-1] > 0

        matches = np.flatnonzero(is_covered & ~is_mismatch)
        _, span_offsets, n_matches = np.unique(
            (np.cumsum(~is_covered) + pair_indices)[matches],
            return_index=True,
            return_counts=True,
        )
        first = matches[span_offsets]
        last = matches[span_offsets + n_matches - 1]
        pair_indices = pair_indices[first]
        positions = positions[first]
        n_words = last - first + 1
        return [
            texts[pair_indices],
            items[pair_indices],
            positions + shifts[pair_indices],
            positions,
            n_words,
            n_words - n_matches,
        ]


class _ItemIndex(_TokenizedItems):
    """Tokenized benchmark items with a hash index of their seed positions."""

    def __init__(self, items: pa.Table, config: SeedConfig):
        super().__init__(items, config)
        words, self._tables = self._items, []
        for offsets in config.offsets:
            counts = np.maximum(words.counts - offsets[-1], 0) * (
                words.counts >= config.min_words
            )
            starts = expand_ranges(words.bounds[:-1], counts)[1]
            hash_index = HashIndex(words.grams(offsets)[starts])
            self._tables.append((offsets, hash_index, starts[hash_index.order]))

    def overlaps(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Find overlaps between a batch of documents and the indexed items."""
        words = plain_words(batch["text"])
        return self.overlaps_at(batch, words, self._alignments(words))

    def _alignments(self, words: TokenizedTexts) -> np.ndarray:
        """Join on seed hash and return distinct (text index, item index, item start offset in the text) rows."""
        alignments = [np.zeros((0, 3), np.int64)]
        for offsets, hash_index, starts in self._tables:
            positions, first_entries, counts = hash_index.find(words.grams(offsets))
            for chunk in chunk_by_size(counts, _CHUNK_SIZE):
                hit_indices, entries = expand_ranges(
                    first_entries[chunk], counts[chunk]
                )
                text_positions = positions[chunk][hit_indices]
                item_positions = starts[entries]
                text_indices = words.text_at(text_positions)
                item_indices = self._items.text_at(item_positions)
                shifts = (text_positions - words.bounds[text_indices]) - (
                    item_positions - self._items.bounds[item_indices]
                )
                alignments.append(
                    np.unique(
                        np.column_stack([text_indices, item_indices, shifts]), axis=0
                    )
                )
        return np.unique(np.concatenate(alignments), axis=0)
