import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.made_up import documents, generate_text, replace_words, table
from tillwise.llm import line_templates
from tillwise.llm.line_templates import (
    find_recurring_lines,
    find_recurring_templates,
    strip_recurring_lines,
)
from tillwise.llm.reports import line_dedup


def reference_recurring_lines(texts):
    """Find recurring lines with a dict-based implementation of the template tree, using its default settings."""
    occurrences_by_tokens = defaultdict(list)
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            tokens = line.split()
            masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
            if tokens:
                occurrences_by_tokens[
                    tuple(masked if 2 * masked.count("<*>") <= len(tokens) else tokens)
                ].append((doc_id, line_no))

    def get_token_keys(tokens):
        return [(len(tokens), tokens[:2], i, tokens[i]) for i in range(2, len(tokens))]

    support = Counter(
        key for tokens in occurrences_by_tokens for key in get_token_keys(tokens)
    )
    by_template = defaultdict(list)
    for tokens, occurrences in occurrences_by_tokens.items():
        counts = sorted(support[key] for key in get_token_keys(tokens))
        constant_keys = tuple(
            key
            for key in get_token_keys(tokens)
            if support[key] >= counts[len(counts) // 3]
        )
        by_template[
            constant_keys or tokens, 2 if len(tokens) > 50 else 3
        ] += occurrences
    recurring = (
        occurrences
        for (_, min_texts), occurrences in by_template.items()
        if len({texts[n] for n, _ in occurrences}) >= min_texts
    )
    return sorted(occurrence for occurrences in recurring for occurrence in occurrences)


def test_removes_templates_with_variable_fields_and_preserves_prose(spark):
    def make_page(doc_id):
        boilerplate = [
            f"Last updated {doc_id}-05-01 by {generate_text(doc_id, 1)} in   the forum",
            "Home",
            f"Page {doc_id}",
        ]
        return [
            boilerplate[0],
            f"It is {generate_text(f'a{doc_id}', 6)}",
            "",
            *boilerplate[1:],
            f"{doc_id} {doc_id * 7}",
        ]

    pages = [make_page(doc_id) for doc_id in range(20)]
    docs = documents(spark, map("\n".join, pages))
    expected = [("\n".join([lines[1], "", lines[5]]), [0, 3, 4]) for lines in pages]
    assert (
        strip_recurring_lines(docs)
        .orderBy("doc_id")
        .select("text", "dropped_lines")
        .collect()
        == expected
    )
    patterns = dict(
        find_recurring_templates(docs).select("pattern", "n_documents").collect()
    )
    assert patterns == {
        "Last updated <*> by <*> in the forum": 20,
        "Home": 20,
        "Page <*>": 20,
    }


def test_recurring_lines_match_reference_on_random_input(spark):
    rng = random.Random(9)

    def generate_line():
        prefix = rng.choices("ab", k=rng.choice([0, 1, 2, 5, 8]))
        suffix = rng.choices(["c", "d", "e7", "f"], k=len(prefix) // 2)
        return " ".join([*prefix, *rng.choice([[], ["x"] * 30]), *suffix])

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(4)) for doc_id in range(80)
    }
    actual = (
        find_recurring_lines(documents(spark, texts.values()))
        .select("doc_id", "line")
        .collect()
    )
    assert 0 < len(actual) < 300 and sorted(actual) == reference_recurring_lines(texts)


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["small leaves", "large leaves and a full filter"]
)
def test_long_line_templates_allow_up_to_one_third_variable_tokens(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(line_templates, "_SMALL_LEAF", 0)
        monkeypatch.setattr(line_templates, "_FILTER_WORDS", 1)
    variable_positions = set(range(2, 98, 3))
    templates = [
        (generate_text("a", 98), variable_positions),
        (generate_text("b", 98), variable_positions | {3}),
        (generate_text("c", 5000), set(range(2, 5000, 100))),
    ]
    texts = {
        doc_id: "\n".join(
            replace_words(*template, seed=doc_id) for template in templates
        )
        for doc_id in range(3)
    }
    docs = documents(spark, texts.values())
    actual = sorted(find_recurring_lines(docs).select("doc_id", "line").collect())
    assert (
        actual
        == reference_recurring_lines(texts)
        == [(doc_id, line_no) for doc_id in texts for line_no in (0, 2)]
    )
    patterns = (row.pattern.split() for row in find_recurring_templates(docs).collect())
    wildcard_positions = {
        len(words): {i for i, word in enumerate(words) if word == "<*>"}
        for words in patterns
    }
    assert wildcard_positions == {98: variable_positions, 5000: templates[2][1]}


def test_removes_lines_over_fifty_words_shared_by_two_distinct_texts(spark):
    shared_lines = [generate_text("long", 51), generate_text("short", 50)]
    texts = [
        "\n".join(
            [
                generate_text(doc_id),
                *shared_lines,
                replace_words(generate_text("form", 74), {9, 40}, doc_id),
            ]
        )
        for doc_id in range(2)
    ]
    docs = documents(
        spark,
        [
            *texts,
            *[generate_text("copied", 80)] * 2,
            "\n".join([generate_text("refrain", 80)] * 2),
        ],
    )
    for keep_first, first_doc_dropped_lines in [(False, [1, 3]), (True, [])]:
        stripped_rows = (
            strip_recurring_lines(docs, keep_first=keep_first)
            .orderBy("doc_id")
            .collect()
        )
        assert [row.dropped_lines for row in stripped_rows] == [
            first_doc_dropped_lines,
            [1, 3],
            [],
            [],
            [],
        ]


def test_keep_first_preserves_template_in_first_document_and_exact_duplicates(spark):
    texts = [f"{generate_text(seed)}\nshared footer" for seed in (1, 2, 3, 1)]
    stripped_rows = (
        strip_recurring_lines(documents(spark, texts), keep_first=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.dropped_lines for row in stripped_rows] == [[], [1], [1], []]


def test_distinct_texts_with_duplicate_ids_are_stripped_independently(spark):
    rows = [
        (-(2**63), "footer\nmine"),
        (-(2**63), "yours\nfooter"),
        (-(2**63), None),
        (2**63 - 1, "footer"),
    ]
    docs = table(spark, [(*row, None) for row in rows])
    assert {row.text for row in strip_recurring_lines(docs).collect()} == {
        "mine",
        "yours",
        None,
        "",
    }
    asc_result, desc_result = (
        {
            row.text
            for row in strip_recurring_lines(
                sorted_df.coalesce(1), keep_first=True
            ).collect()
        }
        for sorted_df in (docs.orderBy("text"), docs.orderBy("text", ascending=False))
    )
    assert (
        asc_result == desc_result
        and sum("footer" in (text or "") for text in asc_result) == 1
        and "" in asc_result
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 100_000)
    many_lines = "\n".join(["own line"] * 50_000)
    cases = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, " \n\n", " \n\n"),
            (4, "footer\r", ""),
            (4, "footer\r", ""),
        ],
        *[(None, "footer", "footer"), (5, f"footer\n{long_line}", long_line)],
        (6, f"{many_lines}\n footer", many_lines),
        *[(i, "copied whole", "copied whole") for i in range(10, 20)],
    ]
    docs = table(spark, [(doc_id, text, expected) for doc_id, text, expected in cases])
    stripped_df = strip_recurring_lines(docs)
    assert stripped_df.columns == [*docs.columns, "dropped_lines"]
    assert [
        row.text == row.source and row.dropped == "mine"
        for row in stripped_df.collect()
    ] == [True] * len(cases)
    assert strip_recurring_lines(docs.limit(0)).isEmpty()


def test_line_dedup_matches_reference(spark, corpus_dir, corpus):
    texts = {document["doc_id"]: document["text"] for document in corpus["documents"]}
    report = line_dedup(spark, corpus_dir).collect()
    assert sorted(
        (row.doc_id, line_no) for row in report for line_no in row.dropped_lines
    ) == reference_recurring_lines(texts)
    for row in report:
        lines = enumerate(texts[row.doc_id].split("\n"))
        assert row.text == "\n".join(
            line for line_no, line in lines if line_no not in row.dropped_lines
        )
