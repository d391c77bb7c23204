"""Synthetic text and DataFrame generators for tests."""

import random
import re

from tillwise.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row",
    "line",
    "size",
    "digest",
    "keep",
    "count",
    "block",
    "node",
    "kind",
    "host",
    "dropped",
    "_salt",
)


def generate_text(seed, n_words=60):
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyzé", k=rng.randint(4, 11)))
        for _ in range(n_words)
    )


def replace_words(text, positions, seed=0):
    """Replace the words at the given positions with random words."""
    return " ".join(
        generate_text(f"{seed}/{i}", 1) if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = (f"'mine' AS {name}" for name in COLLIDING_COLUMNS)
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def documents(spark, texts):
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def reference_tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())
