import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    """Return the directory of a sample dataset large enough to include duplicates, boilerplate and labels."""
    return os.path.join(os.path.dirname(sample_dir), "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Load the sample corpus tables as lists of dicts, keyed by table name."""
    table_names = ("documents", "labels", "benchmark", "pages")
    return {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
