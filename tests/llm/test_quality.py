import math
import random
from collections import Counter

import pytest

from tests.llm.made_up import documents, table
from tillwise.llm.corpus import read_corpus_table
from tillwise.llm.quality import ResamplingConfig, drop_low_quality, resample
from tillwise.llm.reports import clean_labels, quality_selection

LABELS_SCHEMA = "doc_id bigint, good boolean"
NO_HOLDOUT_OPTIONS = {"held_out_share": 1e-9, "tolerance": 1}


def test_weights_match_reference_likelihood_ratio(spark):
    rng = random.Random(11)
    texts = [
        rng.choices(["a", "A", "b", "!!", "é"], [9, n % 4, 3, n % 7, 1], k=20)
        for n in range(40)
    ]

    def extract_ngrams(tokens):
        return [
            *tokens,
            *(
                (left, right) if left != right else "doubled"
                for left, right in zip(tokens, tokens[1:])
            ),
        ]

    raw, target = (
        Counter(ngram for tokens in subset for ngram in extract_ngrams(tokens))
        for subset in (texts, texts[::4])
    )
    log_ratios = {
        ngram: math.log((target[ngram] + 1) / (n * target.total() / raw.total() + 1))
        for ngram, n in raw.items()
    }
    labels = table(
        spark, [(doc_id, doc_id % 4 == 0) for doc_id in range(0, 40, 2)], LABELS_SCHEMA
    )
    scored_df = resample(
        documents(spark, map(" ".join, texts)),
        labels,
        7,
        ResamplingConfig(**NO_HOLDOUT_OPTIONS),
    ).orderBy("doc_id")
    expected = [
        1000 * sum(map(log_ratios.get, extract_ngrams(tokens))) / (20 + 100)
        for tokens in texts
    ]
    assert [row.log_weight for row in scored_df.collect()] == pytest.approx(expected)
    assert scored_df.filter("keep").count() == 7


def test_sampling_is_proportional_to_weight_and_deterministic(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'even', 'odd') AS text"
    )
    labels = docs.filter("doc_id % 2 = 0 OR doc_id % 6 = 1").selectExpr(
        "doc_id", "true AS good"
    )
    config = ResamplingConfig(standard_tokens=1, neutral_tokens=0, **NO_HOLDOUT_OPTIONS)
    sampled_ids = {
        row.doc_id
        for row in resample(docs, labels, 2000, config).filter("keep").collect()
    }
    assert len(sampled_ids) == 2000 and sum(
        doc_id % 2 for doc_id in sampled_ids
    ) == pytest.approx(500, abs=70)
    rerun_df = resample(docs.repartition(3), labels, 2000, config).filter("keep")
    assert {row.doc_id for row in rerun_df.collect()} == sampled_ids


def test_accuracy_on_held_out_labels(spark, corpus_dir):
    data_dir = corpus_dir.replace("sf0.01", "sf0.1")
    train_labels = clean_labels(spark, data_dir).filter("pmod(hash(doc_id), 4) > 0")
    scored_df = resample(read_corpus_table(spark, data_dir, "documents"), train_labels)
    holdout_df = (
        read_corpus_table(spark, data_dir, "labels")
        .join(train_labels, "doc_id", "anti")
        .join(scored_df, "doc_id")
    )
    categorized_df = holdout_df.selectExpr(
        "if(quality = 0, 'junk', if(toxic = 1, 'toxic', 'clean')) AS kind",
        "int(keep) AS keep",
    )
    keep_rates = dict(categorized_df.groupBy("kind").avg("keep").collect())
    assert (
        keep_rates["clean"] > 0.97
        and keep_rates["junk"] < 0.03
        and keep_rates["toxic"] < 0.3
    )


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, "fine words here") for doc_id in range(40)] + [
        (doc_id, "$$ $$ $$") for doc_id in range(40, 60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, " \n"),
        (63, "fine words here " * 60_000),
        (1, "fine words here"),
        (None, "$$"),
    ]
    docs = table(spark, [(*row, None) for row in rows])
    label_rows = [(doc_id, doc_id < 40) for doc_id in range(10, 50)] + [
        (63, True),
        (45, True),
        (2, None),
        (None, True),
    ]
    filtered_df = drop_low_quality(
        docs,
        table(spark, label_rows, LABELS_SCHEMA),
        ResamplingConfig(max_target_documents=30),
    )
    assert filtered_df.columns == docs.columns
    assert Counter(
        row.doc_id for row in filtered_df.select("doc_id").collect()
    ) == Counter([*range(40), 1, 63, None])

    no_labels_df = resample(docs, table(spark, [], LABELS_SCHEMA))
    assert sorted(no_labels_df.filter("NOT keep").collect()) == [
        (doc_id, 0, None, False) for doc_id in (60, 61, 62)
    ]
    assert drop_low_quality(
        docs.limit(0), table(spark, label_rows, LABELS_SCHEMA)
    ).isEmpty()


def test_quality_selection_classifies_every_document(spark, corpus_dir, corpus):
    keep_by_id = {
        row.doc_id: row.keep for row in quality_selection(spark, corpus_dir).collect()
    }
    assert len(keep_by_id) == len(corpus["documents"])
    assert not any(
        keep_by_id[label["doc_id"]]
        for label in corpus["labels"]
        if not label["quality"]
    )
