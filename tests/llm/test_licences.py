import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import documents, generate_text, replace_words, table
from tillwise.llm.licences.automaton import SuffixAutomaton
from tillwise.llm.licences.scan import ChainingConfig, LicenceScanner, scan_licences
from tillwise.llm.licences.templates import KEY_PHRASES, FULL_TEXT_TEMPLATES, Template
from tillwise.llm.reports import licence_scan
from tillwise.llm.words import ascii_folded_words


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )


def find_phrase_offsets(phrase, words):
    return [
        offset
        for offset in range(len(words))
        if words[offset : offset + len(phrase)] == phrase
    ]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_return_longest_matching_suffix_lengths(templates, text):
    lengths = [
        length for _, length in SuffixAutomaton(templates).matching_statistics(text)
    ]
    assert lengths == [
        max(
            (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in template for template in templates)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]


def test_finds_all_exact_matches_with_overlapping_and_duplicate_templates():
    rng = random.Random(8)
    for _ in range(200):
        phrases = [rng.choices("abc", k=rng.randint(1, 6)) for _ in range(5)]
        texts = [rng.choices("abcd", k=rng.randrange(60)) for _ in range(3)]
        scanner = LicenceScanner(
            [Template("any", " ".join(phrase)) for phrase in phrases], ChainingConfig()
        )
        spans_per_text = scanner.spans(
            ascii_folded_words(pa.array(map(" ".join, texts)))
        )
        for words, spans in zip(texts, spans_per_text):
            expected = [
                (offset, i)
                for i, phrase in enumerate(phrases)
                for offset in find_phrase_offsets(phrase, words)
            ]
            assert sorted((span.first_word, span.template) for span in spans) == sorted(
                expected
            )


def test_distinguishes_similar_licences(spark):
    texts = [
        f"{generate_text(1)}\n{template.text}\n{generate_text(2)}"
        for template in FULL_TEXT_TEMPLATES
    ]
    results = sorted(scan_licences(documents(spark, texts)).collect())
    assert [{span.label for span in row.spans} for row in results] == [
        {template.label} for template in FULL_TEXT_TEMPLATES
    ]


def test_matches_are_chained_across_edits_but_not_across_copies_or_long_gaps(spark):
    licence = generate_text("licence", 100)
    first_half = " ".join(licence.split()[:50])
    second_half = " ".join(licence.split()[50:])
    texts = [
        f"{generate_text(1, 7)} {replace_words(licence, {20, 21, 60})}",
        f"{first_half} {generate_text(2, 15)} {second_half}",
        f"{licence} {licence}",
        f"{first_half} {generate_text(2, 40)} {second_half}",
        f"{second_half} {first_half}",
    ]
    results = sorted(
        scan_licences(documents(spark, texts), [Template("own", licence)]).collect()
    )
    assert [
        [(span.first_word, span.end_word, span.coverage) for span in row.spans]
        for row in results
    ] == [*[[(7, 107, 0.97)], [(0, 115, 1)], [(0, 100, 1), (100, 200, 1)], [], []]]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "CC"),
        (4, "BY-NC"),
        (5, "cc_by\nNC"),
        (5, "cc_by\nNC"),
        (None, "cc by nc"),
    ]
    rows += [(6, "cc by\u00a0nc"), (7, "cc by nc " * 60_000)]
    scanned_df = scan_licences(
        table(spark, [(*row, None) for row in rows])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert [
        (row.doc_id, row.n_words, len(row.spans)) for row in scanned_df.collect()
    ] == [
        *[(None, 3, 1), (1, 0, 0), (2, 0, 0), (3, 1, 0), (4, 2, 0)],
        *[(5, 3, 1), (5, 3, 1), (6, 2, 0), (7, 180_000, 60_000)],
    ]
    assert scan_licences(table(spark, [])).isEmpty()


def test_licence_scan_counts_key_phrase_occurrences(spark, corpus_dir, corpus):
    report = {row.doc_id: row for row in licence_scan(spark, corpus_dir).collect()}
    assert any(row.labels != row.base_labels for row in report.values())
    for document in corpus["documents"]:
        words, row = reference_tokenize(document["text"]), report[document["doc_id"]]
        matches = [
            (offset, label)
            for label, phrase in KEY_PHRASES
            for offset in find_phrase_offsets(reference_tokenize(phrase), words)
        ]
        offsets = [offset for offset, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            len(words),
            len(matches),
            min(offsets, default=None),
            max(offsets, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
        assert (row.score > 0) == bool(row.labels) and row.score <= 1
