"""Detect credentials in text and separate live secrets from examples by their distribution across the corpus.

A tutorial key appears under many owners or in very many repositories, while a leaked key is confined to a few
repositories of one owner. Only built-in SQL functions are used, and secrets are hashed before any shuffle or output.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import coalesce_empty
from tillwise.llm.expressions import let, prefix_sums
from tillwise.operators.joins import salted_join
from tillwise.sources.storage import truncate_lineage


class SecretDetector(NamedTuple):
    """A detection rule. ``group`` of the Java regex ``pattern`` captures the secret and must end where the match ends."""

    kind: str
    pattern: str
    group: int
    min_length: int


GENERIC_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]+", 0, 18),
    SecretDetector("hex", "[0-9a-f]{16,}", 0, 16),
)
# Publicly documented formats: service token prefixes, JSON web tokens, passwords in URLs and PEM key bodies.
FORMAT_DETECTORS = (
    SecretDetector("service", r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[\w-]+", 0, 24),
    SecretDetector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]++\.eyJ[\w-]++\.[\w-]+", 0, 32),
    SecretDetector("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6),
    SecretDetector(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        1,
        40,
    ),
)
DETECTORS = (*GENERIC_DETECTORS, *FORMAT_DETECTORS)

# Common placeholder values, and the minimum entropy of a generated secret in bits per character.
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|12345678"
)
MIN_ENTROPY = 2.5


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 3,
    detectors: Sequence[SecretDetector] = DETECTORS,
    example_repositories: int = 1000,
) -> DataFrame:
    """Return one row per candidate secret: doc_id, kind, start, end, digest, n_repositories, n_owners, status, match_start.

    Matches are leftmost and non-overlapping within a kind. ``start`` and ``end`` (exclusive) are the code point
    offsets of the secret, excluding any variable name it is assigned to; the full match, name included, begins at
    ``match_start``. ``digest`` is the secret's SHA-256. The counts are the distinct repositories and owners in which
    that value appears across ``docs``. The status is the first that applies:

    - ``example``: found under at least ``example_owners`` owners or in at least ``example_repositories`` repositories.
      The repository threshold is high because an owner may reuse a real key in many repositories;
    - ``placeholder``: has low entropy or matches ``PLACEHOLDER_PATTERN``;
    - ``shared``: found under multiple owners;
    - ``live``: looks random and is found under a single owner.

    Null and empty texts yield no secrets, and rows with a null ``doc_id`` are dropped. A null owner or repository
    counts as one distinct value. Duplicate rows count once, and other columns are ignored.
    """
    candidates = truncate_lineage(
        _find_candidates(docs, repository_col, owner_col, detectors).distinct()
    )
    # Each step is partially aggregated before its shuffle, so a very common secret doesn't cause skew.
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("digest", "owner").count()
    digest_counts = by_owner.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    status = (
        F.when(
            (F.col("n_owners") >= example_owners)
            | (F.col("n_repositories") >= example_repositories),
            "example",
        )
        .when(~F.col("looks_random"), "placeholder")
        .when(F.col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    return salted_join(candidates, digest_counts, ["digest"]).select(
        "doc_id",
        "kind",
        "start",
        "end",
        "digest",
        "n_repositories",
        "n_owners",
        status.alias("status"),
        "match_start",
    )


def _find_candidates(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    detectors: Sequence[SecretDetector],
) -> DataFrame:
    spans = F.concat(
        *(_match_spans(coalesce_empty(), detector) for detector in detectors)
    )
    id_cols = (
        "doc_id",
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
    )
    matches = docs.filter(F.col("doc_id").isNotNull()).select(*id_cols, F.inline(spans))
    secret = F.col("secret")
    return matches.withColumns(
        {
            "start": F.col("end") - F.length(secret),
            "digest": F.sha2(secret, 256),
            "looks_random": ~secret.rlike(PLACEHOLDER_PATTERN)
            & (_entropy(secret) >= MIN_ENTROPY),
        }
    ).drop("secret")


def _match_spans(text: Column, detector: SecretDetector) -> Column:
    """Return an array of (kind, match_start, end, secret). Spark has no match offsets, so substring lengths are summed."""
    pattern = F.lit(detector.pattern)

    def find_valid_spans(secrets: Column) -> Column:
        spans = let(
            F.regexp_extract_all(text, pattern, 0),
            lambda matches: compute_spans(secrets, matches),
        )
        return F.when(
            F.exists(secrets, has_min_length),
            F.filter(spans, lambda span: has_min_length(span.secret)),
        )

    def compute_spans(secrets: Column, matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(F.concat_ws("", gap, match)),
        )
        ends = F.slice(prefix_sums(lengths), 2, F.size(secrets))
        return F.transform(ends, lambda end, i: build_span(matches[i], secrets[i], end))

    def build_span(match: Column, secret: Column, end: Column) -> Column:
        match_start = (end - F.length(match)).alias("match_start")
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            match_start,
            end.alias("end"),
            secret.alias("secret"),
        )

    def has_min_length(secret: Column) -> Column:
        return F.length(secret) >= detector.min_length

    return F.coalesce(
        let(F.regexp_extract_all(text, pattern, detector.group), find_valid_spans),
        F.array(),
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string in bits per character."""
    characters = F.array_distinct(F.regexp_extract_all(value, F.lit("(?s)."), 0))
    probabilities = F.transform(
        characters, lambda char: 1 - F.length(F.replace(value, char)) / F.length(value)
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
