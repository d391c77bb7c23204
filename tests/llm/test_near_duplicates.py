import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    documents,
    reference_tokenize,
    generate_text,
    replace_words,
    table,
)
from tests.stops import calls_of
from tillwise.llm.near_duplicates import classes as classing
from tillwise.llm.near_duplicates import similarity
from tillwise.llm.near_duplicates.classes import (
    drop_near_duplicates,
    find_duplicate_classes,
)
from tillwise.llm.near_duplicates.similarity import (
    SimilarityConfig,
    Shingles,
    probability_jaccard,
)
from tillwise.llm.reports import near_duplicates


def count_shingles(text, width=5):
    words = reference_tokenize(text)
    return Counter(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_probability_jaccard(left, right):
    weight_pairs = Counter(
        (left[key], right[key]) for key in left.keys() | right.keys()
    )
    return sum(
        n / sum(m * max(x / a, y / b) for (x, y), m in weight_pairs.items())
        for (a, b), n in weight_pairs.items()
        if a and b
    )


def reference_duplicate_classes(texts):
    """Compute duplicate classes by brute force, comparing every pair of texts that share a shingle."""
    counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(group, 2)
    }
    classes = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in pairs:
        low, high = sorted([classes[left_id], classes[right_id]])
        if (
            low < high
            and reference_probability_jaccard(counts[left_id], counts[right_id])
            >= 0.8 - 1e-9
        ):
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return classes


def collect_duplicate_classes(docs, **options):
    return dict(
        find_duplicate_classes(docs, **options).select("doc_id", "class_id").collect()
    )


@pytest.mark.parametrize("seed", range(8))
def test_signatures_approximate_exact_probability_jaccard(seed):
    size = 3 + 40 * (seed % 3)
    weights = np.random.default_rng(seed).choice([0, 1, 1, 2, 9], (2, size)) + np.eye(
        1, size
    )
    exact = reference_probability_jaccard(
        *(Counter(dict(enumerate(row))) for row in weights)
    )
    assert probability_jaccard(
        *(weights / weights.sum(axis=1, keepdims=True))
    ) == pytest.approx(exact)
    texts = [
        " ".join(f"w{word} " * int(count) for word, count in enumerate(row))
        for row in weights
    ]
    left, right = Shingles.of(pa.array(texts), 1).signatures(8192)
    assert np.mean(left == right) == pytest.approx(exact, abs=0.025)


@pytest.mark.parametrize("bitmap_bits", [8192, 3])
def test_similarity_bound_has_no_false_negatives_for_weighted_texts(
    monkeypatch, bitmap_bits
):
    monkeypatch.setattr(similarity, "_BITMAP_BITS", bitmap_bits)
    rng = random.Random(12)
    texts = [
        " ".join(rng.choices("ab", [4, 1], k=rng.randint(3, 14))) for _ in range(150)
    ]
    merged = SimilarityConfig().merge_classes(
        pa.array(texts), np.zeros((150, 1)), np.arange(150)
    )
    assert dict(enumerate(merged)) == reference_duplicate_classes(
        dict(enumerate(texts))
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(["one", generate_text(1, 3000), None, generate_text(2, 30)])
    batched = Shingles.of(texts, 5).signatures(144)
    assert batched.tolist() == [
        Shingles.of(texts[i : i + 1], 5).signatures(144)[0].tolist() for i in range(4)
    ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 8_000], ids=["whole bundles", "many tiles"]
)
def test_duplicate_classes_match_brute_force(spark, block_bytes):
    rng = random.Random(10)
    texts = [generate_text(i, 100) for i in range(30)]
    for i in range(120):
        parent = rng.choice([texts[0], texts[0], texts[1], rng.choice(texts)])
        texts.append(
            replace_words(
                parent, rng.sample(range(100), rng.choice([0, 1, 1, 2, 3, 6])), i
            )
        )
    rng.shuffle(texts)
    expected = reference_duplicate_classes(dict(enumerate(texts)))
    assert 40 < len(set(expected.values())) < 100
    assert (
        collect_duplicate_classes(documents(spark, texts), block_bytes=block_bytes)
        == expected
    )


def test_group_that_fits_one_task_is_still_tiled_without_losing_matches(spark):
    rng = random.Random(13)
    original = generate_text(1, 100)
    texts = [
        replace_words(original, rng.sample(range(100), rng.choice([1, 1, 3])), i)
        for i in range(320)
    ]
    with calls_of(classing, "_verify") as verify_calls:
        actual = collect_duplicate_classes(documents(spark, texts))
    assert actual == reference_duplicate_classes(dict(enumerate(texts)))
    assert len(verify_calls) == 2
    for tiles, *_ in verify_calls:
        sizes = [
            n_texts for *_, n_texts in tiles.groupBy("bundle", "tile").count().collect()
        ]
        assert max(sizes) < sum(sizes) / 4


def test_heavily_duplicated_row_is_verified_once(spark):
    text = generate_text(1, 100)
    docs = table(
        spark,
        [(1, text, None)] * 500
        + [(1, generate_text(2), None), (2, replace_words(text, {50}), None)],
    )
    with calls_of(classing, "_verify") as verify_calls:
        assert collect_duplicate_classes(docs) == {1: 1, 2: 1}
    assert [candidates.count() for _, candidates, _ in verify_calls] == [3]


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    at_threshold = generate_text(1, 104)
    below_threshold = generate_text(2, 104)
    texts = [
        at_threshold,
        " ".join(at_threshold.split()[:84]),
        below_threshold,
        " ".join(below_threshold.split()[:83]),
    ]
    texts += [generate_text(3) + " spam" * 5, generate_text(3) + " spam" * 500]
    assert collect_duplicate_classes(documents(spark, texts)) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (-1, None),
        (2, ""),
        (3, "!!"),
        (4, "??"),
        (5, "Two words"),
        (6, "two, WORDS!"),
        (7, "two words more"),
    ]
    rows += [
        (8, long_text),
        (9, replace_words(long_text, {5})),
        (10, generate_text(2)),
        (10, generate_text(2)),
        (None, generate_text(2)),
    ]
    docs = table(
        spark,
        [
            (*row, None)
            for row in [*rows, *((doc_id, "copy") for doc_id in range(100, 400))]
        ],
    )
    expected = {
        -1: -1,
        2: -1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
        8: 8,
        9: 8,
        10: 10,
    } | dict.fromkeys(range(100, 400), 100)
    assert collect_duplicate_classes(docs) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter({*expected.values(), None})
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_near_duplicates_job_matches_brute_force(spark, corpus_dir, corpus):
    expected = reference_duplicate_classes(
        {document["doc_id"]: document["text"] for document in corpus["documents"]}
    )
    report = near_duplicates(spark, corpus_dir).collect()
    assert sorted(report) == sorted(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    )
