import itertools
import random
import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.llm import words
from tillwise.llm.arrays import chunk_by_size
from tillwise.llm.components import connected_components
from tillwise.llm.corpus import select_arrow_texts
from tillwise.llm.expressions import bisect_right, permute_index, prefix_sums
from tillwise.sources.tables import create_local_dataframe

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "É",
    "7",
    " ",
    "\n",
    "\u00a0",
    "—",
    "!",
    "_",
    "\0",
    "🍔",
    "字",
    "\u0301",
    "abcdefgh",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
)


def reference_tokenize(text):
    def classify_char(char):
        return "blank" if char.isspace() else unicodedata.category(char)[0] in "LNM"

    return [
        ("".join(run), is_word)
        for is_word, run in itertools.groupby(text, classify_char)
        if is_word != "blank"
    ]


def ascii_words(text):
    lowercased = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


REFERENCE_TOKENIZERS = {
    words.words_and_signs: lambda text: [
        token for token, _ in reference_tokenize(text)
    ],
    words.plain_words: lambda text: [
        token
        for token, is_word in reference_tokenize(pc.utf8_lower(text).as_py())
        if is_word
    ],
    words.ascii_folded_words: ascii_words,
}


@pytest.mark.parametrize("splitter", REFERENCE_TOKENIZERS)
@settings(deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_hashes_are_equal_iff_tokens_are_equal(splitter, texts):
    actual = splitter(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [REFERENCE_TOKENIZERS[splitter](text or "") for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    tokens = list(itertools.chain(*expected))
    assert (
        len(set(zip(tokens, actual.hashes)))
        == len(set(tokens))
        == len(set(actual.hashes))
    )


def test_chunk_by_size_respects_limit_and_isolates_oversized_items():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_by_size(np.array([2, 3, 9, 1, 0, 4, 1]), 5)
    ] == [*[(0, 2), (2, 3), (3, 6), (6, 7)]]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text that is deliberately corrupted.
    df = spark.sql("SELECT 1 AS doc_id, string(unhex('61FF62')) AS text")
    assert select_arrow_texts(df).toArrow()["text"].to_pylist() == ["a\ufffdb"]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 1000])
def test_prefix_sums(spark, length):
    values = F.slice(F.sequence(F.lit(1), F.lit(1000)), 1, length)
    assert spark.range(1).select(prefix_sums(values)).first()[0] == list(
        itertools.accumulate(range(length + 1))
    )


def test_bisect_right_handles_duplicate_and_empty_bounds(spark):
    bounds = [1, 3, 3, 4, 8]
    actual = (
        spark.range(10)
        .select(bisect_right(bounds, F.col("id")), bisect_right([], F.col("id")))
        .collect()
    )
    assert actual == [
        (sum(bound <= value for bound in bounds), 0) for value in range(10)
    ]


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_permute_index_is_bijective_and_varies_by_key(spark, size):
    permuted_columns = (
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    )
    permutation_a, permutation_b = zip(
        *spark.range(size).select(*permuted_columns).collect()
    )
    assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
    if size > 2:
        assert (
            np.abs(
                np.corrcoef([range(size), permutation_a, permutation_b]) - np.eye(3)
            ).max()
            < 0.12
        )


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(100, 400)),
        (2000, 2000),
        (999, 100),
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "node bigint, root bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
