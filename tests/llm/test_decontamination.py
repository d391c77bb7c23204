import itertools
import random

import numpy as np
import pytest

from tests.llm.made_up import (
    documents,
    reference_tokenize,
    generate_text,
    replace_words,
    table,
)
from tests.stops import calls_of
from tillwise.llm import decontamination
from tillwise.llm.bloom import BloomFilter
from tillwise.llm.decontamination import SeedConfig, drop_contaminated, find_overlaps
from tillwise.llm.reports import benchmark_overlaps

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_overlaps(text, item):
    """Yield overlaps by brute force, comparing every window of the benchmark item at every text offset."""
    text, item = reference_tokenize(text), reference_tokenize(item)
    width, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
    for offset in range(-len(item), len(text)) if len(item) >= 7 else ():
        positions = range(max(0, -offset), min(len(item), len(text) - offset))
        windows = (
            positions[start : start + width]
            for start in range(len(positions) - width + 1)
        )
        matching_windows = (
            window
            for window in windows
            if sum(item[p] != text[p + offset] for p in window) <= max_mismatches
        )
        covered = set().union(*matching_windows)
        for is_covered, run in itertools.groupby(positions, covered.__contains__):
            matches = [p for p in run if is_covered and item[p] == text[p + offset]]
            if matches:
                n_words = matches[-1] - matches[0] + 1
                yield matches[0] + offset, matches[0], n_words, n_words - len(matches)


@pytest.mark.parametrize("part_bytes", [10**6, 150], ids=["one part", "several parts"])
def test_overlaps_match_brute_force_reference(spark, part_bytes):
    rng = random.Random(6)
    texts, items = (
        [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(n)]
        for n in (60, 8)
    )
    items += ["a b a b a b a", "a b a"]
    overlaps_df = find_overlaps(
        documents(spark, texts),
        table(spark, enumerate(items), BENCHMARK_SCHEMA),
        part_bytes=part_bytes,
    )
    expected = [
        (doc_id, item_id, *overlap)
        for (doc_id, text), (item_id, item) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        for overlap in reference_overlaps(text, item)
    ]
    assert len(expected) > 100 and sorted(overlaps_df.collect()) == sorted(expected)


def test_partitioned_benchmark_verifies_only_candidate_documents(spark):
    items = [generate_text(f"item {i}", 20) for i in range(6)]
    contaminated_rows = [
        (100 + i, f"{generate_text(i)} {replace_words(item, {4, 9})}")
        for i, item in enumerate(items)
    ]
    rows = [
        *((i, generate_text(i)) for i in range(50)),
        *contaminated_rows,
        (None, items[0]),
        (60, None),
        (61, ""),
    ]
    docs = table(spark, [(*row, None) for row in rows])
    benchmark = table(spark, enumerate([*items, None]), BENCHMARK_SCHEMA)
    with calls_of(decontamination, "_verify") as verify_calls:
        overlaps = set(find_overlaps(docs, benchmark, part_bytes=500).collect())
    assert len(overlaps) == 7 and overlaps == set(
        find_overlaps(docs, benchmark).collect()
    )
    ((candidates_df, _),) = verify_calls
    candidate_pairs = [
        (row.doc_id, hit.item_id) for row in candidates_df.collect() for hit in row.hits
    ]
    assert len(candidate_pairs) == 7 and set(candidate_pairs) == {
        row[:2] for row in overlaps
    }


def test_large_benchmark_with_null_and_duplicate_ids_is_not_collected_to_driver(spark):
    items = [
        (1, generate_text("a", 20)),
        (1, generate_text("b", 25)),
        (None, generate_text("c", 30)),
        (2, generate_text("d", 6)),
        (3, None),
    ]
    rows = [
        (7, items[0][1]),
        (7, f"so {items[1][1]}"),
        (None, f"{items[2][1]} {items[2][1]}"),
        (8, items[3][1]),
    ]
    docs = table(spark, [(*row, None) for row in rows * 2])
    benchmark = table(spark, items * 2, BENCHMARK_SCHEMA)
    with calls_of(type(docs), "toArrow") as to_arrow_calls, calls_of(
        type(docs), "collect"
    ) as collect_calls:
        overlaps_df = find_overlaps(docs, benchmark, part_bytes=300)
    assert not any("text" in df.columns for df, *_ in [*to_arrow_calls, *collect_calls])
    assert overlaps_df.orderBy("n_words", "first_word").collect() == [
        *[
            (7, 1, 0, 0, 20, 0),
            (7, 1, 1, 0, 25, 0),
            (None, None, 0, 0, 30, 0),
            (None, None, 30, 0, 30, 0),
        ]
    ]


@pytest.mark.parametrize(
    ("n_hashes", "address_bits", "most_false"),
    [(0, 22, 0), (5000, 22, 0.002), (5000, 9, 0.1)],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, n_hashes, address_bits, most_false
):
    hashes_df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom = BloomFilter(hashes_df.filter(f"id < {n_hashes}"), address_bits)
    is_positive = bloom.may_hold(
        hashes_df.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert is_positive[:n_hashes].all() and is_positive[n_hashes:].mean() <= most_false


def test_overlaps_allow_at_most_two_substitutions(spark):
    item = generate_text("item", 13)
    substitutions = [
        positions
        for count in (0, 1, 2, 3)
        for positions in itertools.combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(1, 5)} {replace_words(item, positions)} {generate_text(2, 5)}"
        for positions in substitutions
    ]
    overlaps = find_overlaps(
        documents(spark, texts), table(spark, [(1, item)], BENCHMARK_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in overlaps) == [
        i for i, positions in enumerate(substitutions) if len(positions) < 3
    ]


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 30)
    fragments = " ".join(item.split()[:10]), " ".join(item.split()[10:20])
    reformatted = item.upper().replace(" ", ",\n“")
    rows = [
        (1, None),
        (2, ""),
        (3, fragments[0]),
        (4, fragments[1]),
        (5, reformatted),
        (5, reformatted),
        (None, item),
    ]
    docs = table(
        spark,
        [(*row, None) for row in [*rows, (6, f"{generate_text(1, 150_000)} {item}")]],
    ).coalesce(1)
    benchmark = table(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (None, generate_text(9))],
        BENCHMARK_SCHEMA,
    )
    assert set(find_overlaps(docs, benchmark).collect()) == {
        *[(5, 1, 0, 0, 30, 0), (None, 1, 0, 0, 30, 0), (6, 1, 150_000, 0, 30, 0)]
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and {
        row.doc_id for row in clean_df.collect()
    } == {1, 2, 3, 4, None}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()


def test_seed_config_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedConfig(masks=("111111",))


def test_report_flags_all_13gram_matches_and_requires_a_shared_4gram(
    spark, corpus_dir, corpus
):
    def extract_ngrams(text, n):
        words = reference_tokenize(text)
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(
            *(extract_ngrams(item["text"], n) for item in corpus["benchmark"])
        )
        return {
            document["doc_id"]
            for document in corpus["documents"]
            if benchmark_ngrams & extract_ngrams(document["text"], n)
        }

    report = benchmark_overlaps(spark, corpus_dir).collect()
    assert len(report) == len(corpus["documents"])
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in report if row.contaminated}
        <= find_overlapping_doc_ids(4)
    )
