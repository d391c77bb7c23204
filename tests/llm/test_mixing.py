import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import DOCUMENTS_SCHEMA, table
from tests.stops import calls_of
from tillwise.llm import mixing, reports
from tillwise.llm.corpus import SCHEMAS
from tillwise.llm.mixing import (
    ShardLayout,
    MixPlan,
    allocate_capped_quotas,
    mix_sources,
)
from tillwise.llm.reports import source_mix
from tillwise.operators import joins
from tillwise.sources.tables import create_local_dataframe

LAYOUT = ShardLayout(block_words=8, shard_blocks=16)


def make_numbered_text(doc_id, n_words):
    return " ".join(f"{doc_id}:{i}" for i in range(n_words))


def test_excess_quota_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_quotas(100, [1, 2, 3, 4, 0], [1000, 24, 1000, 4, 1000]) == [
        18,
        24,
        54,
        4,
        0,
    ]
    assert allocate_capped_quotas(100, [1, 1], [10, 0]) == [10, 0]


def test_blocks_match_mix_plan(spark):
    rng = random.Random(5)
    sources = {doc_id: "big" for doc_id in range(100)} | {
        100: "tiny",
        101: None,
        102: None,
        103: "unwanted",
    }
    sizes = {doc_id: rng.randrange(30) for doc_id in sources} | {
        7: 900,
        100: 11,
        101: 400,
    }
    rows = [
        (doc_id, make_numbered_text(doc_id, sizes[doc_id]), source)
        for doc_id, source in sources.items()
    ]
    docs = table(
        spark,
        [
            *rows,
            rows[7],
            (200, None, "mute"),
            (201, " \t\n", "mute"),
            (None, "no id", "big"),
        ],
    )
    mix = mix_sources(docs, {"big": 1, "tiny": 5, None: 1, "mute": 2}, layout=LAYOUT)
    usage = mix.usage().collect()
    blocks = sorted(mix.blocks(docs).collect(), key=lambda block: block.slot)

    assert sorted(row.doc_id for row in usage) == [*sources, 200, 201]
    targets = {row.source: row.target for row in usage}
    assert (targets["tiny"], targets["mute"], targets["unwanted"]) == (33, 0, 0)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))

    assert [(block.shard, block.slot) for block in blocks] == [
        (slot // 16, slot) for slot in range(len(blocks))
    ]
    word_counts = Counter(word for block in blocks for word in block.text.split())
    for row in usage:
        assert row.taken == sum(
            word_counts[f"{row.doc_id}:{i}"] for i in range(row.size)
        )
    for source in ("big", "tiny", None):
        source_blocks = [block for block in blocks if block.source == source]
        counts = [
            word_counts[f"{n}:{i}"]
            for n in sources
            if sources[n] == source
            for i in range(sizes[n])
        ]
        assert sum(counts) == round(targets[source]) and max(counts) <= min(
            min(counts) + 1, 3
        )
        assert [block.epoch for block in source_blocks] == sorted(
            block.epoch for block in source_blocks
        )
        assert (
            sum(block.n_words != 8 for block in source_blocks)
            <= source_blocks[-1].epoch + 1
        )
    for block in blocks:
        assert len(block.text.split()) == block.n_words
        assert [
            int(piece.split(":")[0]) for piece in block.text.split("\n\n")
        ] == block.doc_ids


def test_shard_counts_are_multinomial_and_deterministic(spark):
    docs = table(
        spark,
        [
            (doc_id, make_numbered_text(doc_id, 80), "ab"[doc_id % 2])
            for doc_id in range(640)
        ],
    )
    pieces = mix_sources(docs, [1, 3], layout=LAYOUT).pieces.collect()
    counts = np.bincount(
        [piece.shard for piece in pieces if piece.source == "a"], minlength=400
    )
    assert counts.mean() == 4 and counts.var() == pytest.approx(
        16 * 0.25 * 0.75, rel=0.2
    )
    assert sorted(
        mix_sources(docs.repartition(5), [1, 3], layout=LAYOUT).pieces.collect()
    ) == sorted(pieces)
    assert sorted(
        mix_sources(docs, [1, 3], layout=ShardLayout(8, 16, seed=1)).pieces.collect()
    ) != sorted(pieces)


def test_preserves_whitespace_in_very_long_text(spark):
    docs = table(spark, [(1, "a\u00a0b\tc\n" * 102_400, "web")])
    blocks = (
        mix_sources(docs, [1]).blocks(docs).groupBy("n_words", "text").count().collect()
    )
    assert blocks == [(1024, ("a\u00a0b\tc\n" * 512).strip(), 200)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input_produces_no_blocks(spark, rows):
    docs = table(spark, rows)
    mix = mix_sources(docs, [1, 2])
    assert mix.usage().select("target", "taken").collect() == [(0, 0)] * len(rows)
    assert mix.blocks(docs).isEmpty()


def test_source_mix_assigns_weights_in_code_point_order(spark, corpus_dir, corpus):
    sizes = {
        document["doc_id"]: len(document["text"].split())
        for document in corpus["documents"]
    }
    names = sorted({document["source"] for document in corpus["documents"]})
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    usage = source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in usage} == sizes
    for name, weight in weights.items():
        source_rows = [row for row in usage if row.source == name]
        assert source_rows[0].target == pytest.approx(
            sum(sizes.values()) * weight / sum(weights.values())
        )
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
    assert all(row.taken <= 3 * row.size for row in usage)


def test_source_mix_counts_words_actually_packed(spark, tmp_path, monkeypatch):
    def mix_with_inflated_counts(docs, weights):
        mix = mix_sources(docs, weights)
        return MixPlan(
            mix.documents, mix.pieces.withColumn("n_words", mix.pieces.n_words + 100)
        )

    rows = [
        (1, "a b c", "en", "web", 5),
        (2, "d\ne", "en", "web", 3),
        (3, None, "en", "web", 0),
    ]
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(reports, "mix_sources", mix_with_inflated_counts)
    assert sorted(
        source_mix(spark, str(tmp_path)).select("doc_id", "taken").collect()
    ) == [(1, 3), (2, 2), (3, 0)]


def test_packs_only_longest_text_for_duplicate_doc_id(spark):
    docs = table(
        spark, [(1, "a b c d e", "web"), (1, "x y z", "web"), (1, None, "books")]
    )
    blocks = mix_sources(docs, [1], layout=ShardLayout(block_words=2)).blocks(docs)
    assert sorted(blocks.select("text", "doc_ids").collect()) == [
        ("a b", [1]),
        ("c d", [1]),
        ("e", [1]),
    ]


def test_text_column_is_shuffled_once(spark, capsys):
    docs = create_local_dataframe(
        spark,
        [(doc_id, make_numbered_text(doc_id, 20), "web") for doc_id in range(30)],
        DOCUMENTS_SCHEMA,
    )
    # The hint keeps Spark from broadcasting a corpus this small.
    mix_sources(docs, [1], layout=LAYOUT).blocks(docs.hint("merge")).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        len(
            [
                columns
                for columns in exchange_inputs
                if re.search("text#|slot#.*buf#", columns)
            ]
        )
        == 1
    )


def test_partitions_are_sized_by_bytes_and_few_documents_are_replicated(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_TASK_BYTES", 60_000)
    monkeypatch.setattr(mixing, "_STRETCHES", 4)
    sources = [
        "web" if doc_id % 10 else f"site {doc_id % 400}" for doc_id in range(5000)
    ]
    docs = table(
        spark,
        [
            (doc_id, make_numbered_text(doc_id, 11), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    with calls_of(mixing, "lookup_join") as join_calls:
        blocks = mix_sources(
            docs, Counter(sources), layout=ShardLayout(8, 16, seed=3)
        ).blocks(docs)
    word_counts = [
        total
        for _, total in blocks.groupBy(F.spark_partition_id()).sum("n_words").collect()
    ]
    assert (
        sum(word_counts) == 55_000
        and len(word_counts) > 20
        and max(word_counts) < 1.5 * np.mean(word_counts)
    )
    ((_, replicas_df, *_),) = join_calls
    assert replicas_df.count() < len(word_counts)


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_packs_edge_case_rows_into_blocks_spanning_many_tasks(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    sources = [None, "", "web", "unwanted"]
    rows = [
        (doc_id, make_numbered_text(doc_id, 1 + doc_id % 5), sources[doc_id % 4])
        for doc_id in range(-20, 60)
    ]
    # Synthetic edge cases: duplicate rows, the same text in two sources, a null ID, and null or blank text.
    edge_cases = [
        *rows[:9],
        (*rows[8][:2], "web"),
        (4, "short", ""),
        (None, "no id", "web"),
        (70, None, None),
        (71, " ", ""),
    ]
    docs = table(spark, rows + edge_cases)
    mix = mix_sources(
        docs, {None: 4, "": 1, "web": 2}, layout=ShardLayout(block_words=32)
    )

    words = {doc_id: text.split() for doc_id, text, _ in rows}
    parts_by_slot = {}
    for piece in sorted(mix.pieces.collect(), key=lambda piece: piece.position):
        parts_by_slot.setdefault(piece.slot, []).append(
            " ".join(words[piece.doc_id][piece.first_word :][: piece.n_words])
        )
    expected = sorted(
        (slot, "\n\n".join(parts)) for slot, parts in parts_by_slot.items()
    )
    assert sorted(mix.blocks(docs).select("slot", "text").collect()) == expected
    assert Counter(mix.usage(docs).collect()) == Counter(mix.usage().collect())
