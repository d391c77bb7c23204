"""Build mixed training blocks from raw documents: quality filtering, deduplication, decontamination and mixing.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``. Each stage takes the Spark session, the output of
the previous stage and the data directory. Stages preserve their input columns, accept empty DataFrames, and handle
edge-case rows as documented by the underlying operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.corpus import pack_row, read_corpus_table, unpack_row
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.line_templates import strip_recurring_lines
from tillwise.llm.mixing import mix_sources
from tillwise.llm.near_duplicates.classes import drop_near_duplicates
from tillwise.llm.quality import drop_low_quality
from tillwise.llm.reports import SOURCE_WEIGHTS, clean_labels
from tillwise.session import build_session
from tillwise.sources.storage import JsonStore, resolve_output_folder


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled clean. Documents with null, empty or blank text are dropped."""
    return drop_low_quality(docs, clean_labels(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template, drop documents left blank as a result, and recompute ``n_chars``.

    Each template is retained in the first document that contains it. Otherwise a cluster of near duplicates would
    lose its content here, before the next stage can select a representative.
    """
    packed_row = pack_row().withField("text", F.lit("")).alias("row")
    stripped_df = strip_recurring_lines(
        docs.select("doc_id", "text", packed_row), keep_first=True
    )
    filtered_df = stripped_df.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return unpack_row(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight and return the packed training blocks, each with its ``doc_ids``."""
    return mix_sources(docs, SOURCE_WEIGHTS).blocks(docs)


STAGES = [
    ("quality", select_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, checkpoint each as Parquet under its name, and return the final output.

    Output is never overwritten, so each run needs a new ``out_dir``. To resume after the last completed stage of an
    interrupted run on the same input, pass that run's output directory as ``resume_from``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    pending_stages = STAGES
    for n_completed, (name, _) in enumerate(STAGES, 1):
        if resume_from and JsonStore(spark, f"{resume_from}/{name}").has("_SUCCESS"):
            docs = spark.read.parquet(f"{resume_from}/{name}")
            pending_stages = STAGES[n_completed:]
    for name, stage in pending_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the output of every stage")
    parser.add_argument(
        "--resume-from",
        help="the output folder of a stopped run, whose finished stages are reused",
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.out_dir, options.resume_from)
