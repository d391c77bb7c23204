import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import documents, generate_text, table
from tillwise.llm.fingerprints import (
    Sketcher,
    sketch_to_hex,
    estimate_collection_containment,
    estimate_containment,
    merge,
    estimate_jaccard,
)
from tillwise.sources.tables import create_local_dataframe


def compare_sketches(spark, pairs, sketcher=Sketcher()):
    pairs_df = create_local_dataframe(spark, pairs, "one string, other string")
    sketches_df = pairs_df.select(
        *(sketcher.sketch(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    left, right = sketches_df.one, sketches_df.other
    return sketches_df.select(
        estimate_jaccard(left, right),
        estimate_containment(left, right),
        sketch_to_hex(left) == sketch_to_hex(right),
    ).collect()


def test_estimates_are_exact_without_sampling(spark):
    pairs = [
        ("a b c d e f g", "b c d e f g h i"),
        ("a b c d e " * 9, "A, b; c d\ne a b c d"),
    ]
    assert compare_sketches(spark, pairs, Sketcher(fraction=1)) == [
        (2 / 5, 2 / 3, False),
        (1, 1, False),
    ]


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = generate_text(1, 2000)
    long_text = generate_text(2, 200_000)
    queries = (passage, f"{passage} {generate_text(3, 2000)}", generate_text(4))
    full_match, half_match, no_match = compare_sketches(
        spark, [(query, f"{long_text} {passage}") for query in queries]
    )
    assert full_match[:2] == (pytest.approx(0.01, abs=0.003), 1)
    assert half_match[1] == pytest.approx(0.5, abs=0.08) and no_match[:2] == (0, 0)


def test_texts_too_short_to_hash_match_only_when_tokens_are_equal(spark):
    pairs = [
        (None, ""),
        ("?!", None),
        ("Hi there", "hi there"),
        ("hi there", "ho there"),
        ("", "hi"),
    ]
    assert (
        compare_sketches(spark, pairs, Sketcher(fraction=1e-9))
        == [(1, 1, True)] * 3 + [(0, 0, False)] * 2
    )


def test_merged_and_downsampled_sketches_match_direct_computation(spark):
    words = generate_text(5, 4000).split()
    first_half, second_half, full_text = (
        F.lit(" ".join(part)) for part in (words[:2004], words[2000:], words)
    )
    sketch_fine = Sketcher(fraction=1 / 4).sketch
    coarse_sketcher = Sketcher(fraction=1 / 16)
    sketches = (
        merge(sketch_fine(first_half), sketch_fine(second_half)),
        sketch_fine(full_text),
        coarse_sketcher.thin(sketch_fine(full_text)),
        coarse_sketcher.sketch(full_text),
    )
    merged, direct_fine, downsampled, direct_coarse = (
        spark.range(1).select(*sketches).first()
    )
    assert merged.hashes == direct_fine.hashes and len(
        direct_fine.hashes
    ) == pytest.approx(1000, rel=0.1)
    assert downsampled == direct_coarse and direct_coarse.hashes == [
        value for value in direct_fine.hashes if value < 2**59
    ]


def test_estimates_collection_containment(spark):
    rows = [
        (1, generate_text(1), None),
        (1, generate_text(1), None),
        (2, f"{generate_text(2, 54)} {generate_text(9, 50)}", None),
        (3, None, None),
    ]
    docs = table(spark, [*rows, (None, generate_text(8), None)])
    collection = documents(spark, [generate_text(1), generate_text(2), None] * 2)
    containment_df = estimate_collection_containment(
        docs, collection, Sketcher(fraction=1)
    )
    assert set(containment_df.collect()) == {
        (1, 56, 1),
        (2, 100, 0.5),
        (3, 0, None),
        (None, 56, 0),
    }
    assert estimate_collection_containment(docs.limit(0), collection).isEmpty()
    assert (
        estimate_collection_containment(docs, collection.limit(0))
        .filter("containment > 0")
        .isEmpty()
    )


def test_sketcher_rejects_invalid_fraction():
    with pytest.raises(ValueError, match="fraction"):
        Sketcher(fraction=0)
