"""All credentials in this file are fake test values."""

import hashlib
import random
import re

from tests.llm.made_up import documents, table
from tillwise.llm.corpus import SCHEMAS
from tillwise.llm.credentials import GENERIC_DETECTORS, find_secrets
from tillwise.llm.reports import secret_scan

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}
ONE = "AKIA" + "Q7ZM2KX9WB4TN6RP"
OTHER = "AKIA" + "H3VD8YC5GJ1LS0UF"
THIRD = "AKIA" + "B5NW9TE2MC7XK4DZ"


def reference_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regex_search(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "🍔",
        "é",
        "AKIA",
        "Z9" * 4,
        "0a1b2c3d",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    texts += [
        None,
        "",
        "token=token = abcdefghijklmnop",
        "0123456789abcdef",
        "é 0123456789abcdef" * 20_000,
    ]
    spans_df = find_secrets(
        documents(spark, texts), detectors=GENERIC_DETECTORS
    ).select("doc_id", "kind", "start", "end")
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_spans(text)
    ]
    assert sorted(spans_df.collect()) == sorted(expected)


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [
        (doc_id, f"see {ONE}", f"repo{doc_id % 50}", f"owner{doc_id % 5}")
        for doc_id in range(300)
    ]
    rows += [
        (400, OTHER, "a", "solo"),
        (401, f"{OTHER} {OTHER}", "b", "solo"),
        (401, f"{OTHER} {OTHER}", "b", "solo"),
    ]
    rows += [
        (500, THIRD, "c", "solo"),
        (501, THIRD, None, None),
        (None, THIRD, "d", "third"),
    ]
    rows += [
        (600, "password = changeme-changeme", "a", "solo"),
        (601, "a" * 20, "a", "solo"),
    ]
    docs = table(
        spark, rows, "doc_id bigint, text string, project string, account string"
    )
    counts_df = (
        find_secrets(docs, "project", "account")
        .groupBy("status", "n_repositories", "n_owners")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        *[
            ("example", 50, 5, 300),
            ("live", 2, 1, 3),
            ("placeholder", 1, 1, 2),
            ("shared", 2, 2, 2),
        ]
    ]


def test_key_at_repository_threshold_is_example_regardless_of_owner_count(spark):
    rows = [
        (doc_id, f"{ONE} {OTHER if doc_id else ''}", "web") for doc_id in range(1000)
    ]
    docs = table(
        spark, [*rows, (1000, f"{THIRD} " * 1000, "web"), (1001, THIRD, "books")]
    )

    def collect_statuses(**options):
        return set(
            find_secrets(docs, **options)
            .select("n_repositories", "n_owners", "status")
            .collect()
        )

    assert collect_statuses() == {
        (1000, 1, "example"),
        (999, 1, "live"),
        (2, 2, "shared"),
    }
    assert collect_statuses(example_repositories=2) == {
        (1000, 1, "example"),
        (999, 1, "example"),
        (2, 2, "example"),
    }


def test_known_format_spans_cover_only_the_secret(spark):
    pem_body = "MIIzQk7Lw9Xy" * 3 + "\n" + "Rt5Vn2Hs8JpQ" * 3 + "=="
    cases = {
        "service": ("use ", "ghp_" + "Zk3Qw9Ly" * 4, " now"),
        "jwt": (
            "Bearer ",
            "eyJ" + "hbGciOiJub25lIn0.eyJ" + "zdWIiOiJub2JvZHkifQ.xYz",
            ".",
        ),
        "url": ("db://admin:", "hunter-7Zq", "@host.example/x"),
        "pem": (
            "-----BEGIN RSA PRIVATE" + " KEY-----\n",
            pem_body,
            "\n-----END RSA PRIVATE KEY-----",
        ),
    }
    secrets_df = find_secrets(documents(spark, map("".join, cases.values())))
    expected = [
        (kind, len(prefix), len(prefix + secret))
        for kind, (prefix, secret, _) in cases.items()
    ]
    assert sorted(secrets_df.select("kind", "start", "end").collect()) == sorted(
        expected
    )


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(table(spark, [])).isEmpty()


def test_secret_scan_reports_spans_and_digest_per_document(spark, corpus_dir, corpus):
    report = {row.doc_id: row for row in secret_scan(spark, corpus_dir).collect()}
    assert len(report) == len(corpus["documents"]) and any(
        row.n_live for row in report.values()
    )
    for document in corpus["documents"]:
        spans, row = (
            reference_spans(document["text"], group=0),
            report[document["doc_id"]],
        )
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )


def test_secret_scan_reports_full_match_spans_per_row(spark, tmp_path):
    cases = [
        (1, f"🍔 API_KEY = '{ONE}'", (1, 1, 0), "assign:2:33,access:13:33", ""),
        (
            1,
            "token=short secret:0123456789abcdef",
            (1, 0, 1),
            "assign:12:35,hex:19:35",
            "",
        ),
        (
            None,
            f"{OTHER} db://admin:hunter-7Zq@host",
            (0, 1, 0),
            "access:0:20",
            ",url:32:42",
        ),
        (2, None, (0, 0, 0), "", ""),
    ]
    rows = [(doc_id, text, "en", "web", None) for doc_id, text, *_ in cases]
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for doc_id, _, counts, base_spans, extra_spans in cases
    ]
    report = [row[:6] for row in secret_scan(spark, str(tmp_path)).collect()]
    assert sorted(report, key=str) == sorted(expected, key=str)
