"""FracMinHash text sketches, implemented with built-in SQL functions only.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range, so its size scales with the text
and all sketches sample the same shingles. Unlike fixed-size sketches, this supports containment estimates between
texts of very different lengths, such as a paragraph and a book. The union of two sketches is the sketch of both texts.

A sketch is a struct of ``hashes`` (distinct, sorted ascending) and ``digest``, a hash of all the words that
distinguishes texts too short to have any sampled hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.expressions import let
from tillwise.operators.joins import salted_join
from tillwise.sources.storage import truncate_lineage

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class Sketcher:
    """FracMinHash sketch builder. Only sketches built with the same settings can be compared or merged."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the fraction must be above 0 and at most 1, and a shingle needs a word"
            )

    def sketch(self, text: Column) -> Column:
        """Build the sketch of a text, tokenised into lower-cased runs of letters and digits.

        A text with fewer than ``shingle_words`` words has one shingle. Null, empty and wordless texts have none and
        all produce the same sketch. Repeated shingles are deduplicated.
        """

        def sketch_words(words: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                shingle_tokens = (
                    F.get(words, start + offset) for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle_tokens), 1)

            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )
            hashes = F.when(
                F.size(words) > 0, F.transform(starts, hash_shingle)
            ).otherwise(F.array())
            return _make_sketch(
                F.sort_array(F.array_distinct(self._retained(hashes))),
                F.xxhash64(words),
            )

        return let(
            F.regexp_extract_all(
                F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
            ),
            sketch_words,
        )

    def thin(self, sketch: Column) -> Column:
        """Downsample a sketch built with a larger fraction to this sketcher's fraction."""
        return let(
            sketch,
            lambda original: _make_sketch(
                self._retained(original.hashes), original.digest
            ),
        )

    def _retained(self, hashes: Column) -> Column:
        return F.filter(hashes, lambda value: value <= int(self.fraction * 2**63) - 1)


def merge(left: Column, right: Column) -> Column:
    """Return the union of two sketches. Merging is commutative and associative."""
    return _make_sketch(
        F.sort_array(F.array_union(left.hashes, right.hashes)),
        F.least(left.digest, right.digest),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. If neither sketch has hashes, return 1 if the digests match and 0 otherwise."""
    n_shared = F.size(F.array_intersect(left.hashes, right.hashes))
    return _overlap_ratio(
        n_shared, F.size(left.hashes) + F.size(right.hashes) - n_shared, left, right
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles in ``reference``. Compare digests if ``query`` has no hashes."""
    return _overlap_ratio(
        F.size(F.array_intersect(query.hashes, reference.hashes)),
        F.size(query.hashes),
        query,
        reference,
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Serialise a sketch as a hexadecimal string in the format ``digest:hash,hash,...``."""
    hex_hashes = F.transform(sketch.hashes, lambda value: F.hex(value))
    return F.concat(F.hex(sketch.digest), F.lit(":"), F.array_join(hex_hashes, ","))


def estimate_collection_containment(
    docs: DataFrame, collection: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Estimate each document's containment in a collection, returning doc_id, n_hashes and containment.

    The collection's merged sketch is kept as a DataFrame with one row per hash. ``containment`` is null for documents
    with no sampled hashes. Rows with the same ``doc_id``, including null, are merged; other columns are ignored.
    """
    hashes = sketcher.sketch(F.col("text")).hashes
    collection_hashes = (
        collection.select(F.explode(hashes).alias("hash"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    doc_hashes = truncate_lineage(
        docs.select("doc_id", F.explode_outer(hashes).alias("hash")).distinct()
    )
    per_document = salted_join(doc_hashes, collection_hashes, ["hash"], "left").groupBy(
        "doc_id"
    )
    return per_document.agg(
        F.count("hash").alias("n_hashes"),
        F.try_divide(F.count("known"), F.count("hash")).alias("containment"),
    )


def _make_sketch(hashes: Column, digest: Column) -> Column:
    return F.struct(hashes.alias("hashes"), digest.alias("digest"))


def _overlap_ratio(
    n_shared: Column, n_total: Column, left: Column, right: Column
) -> Column:
    return F.coalesce(
        F.try_divide(n_shared, n_total), (left.digest == right.digest).cast("double")
    )
