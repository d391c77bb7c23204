"""Corpus jobs. Each applies one operator to a full table in the data directory and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.corpus import read_corpus_table
from tillwise.llm.credentials import DETECTORS, GENERIC_DETECTORS, find_secrets
from tillwise.llm.decontamination import find_overlaps
from tillwise.llm.fingerprints import Sketcher
from tillwise.llm.licences.scan import scan_licences
from tillwise.llm.licences.templates import KEY_PHRASES
from tillwise.llm.line_templates import strip_recurring_lines
from tillwise.llm.mixing import Weights, mix_sources
from tillwise.llm.near_duplicates.classes import find_duplicate_classes
from tillwise.llm.quality import resample
from tillwise.llm.url_filter import RuleIndex, classify_urls
from tillwise.llm.warc.reader import read_warc
from tillwise.llm.warc.writer import ORIGINAL_FIELD, PAGE_FIELD, write_warc
from tillwise.sources.storage import resolve_output_folder
from tillwise.sources.tables import create_local_dataframe

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Default blocklist of spam, gambling, adult and tracking sites.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{suffix}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for suffix in ("com", "net", "org")
)
SOURCE_WEIGHTS = (1, 2, 3)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate secrets per document, treating the source as owner and the document as repository.

    Counts each generic kind and lists all spans as ``kind:start:end``, ordered by position. A generic span covers the
    full match, so an assignment's span starts at the variable name. ``base_sha256`` hashes the list of generic spans
    only. ``n_live`` and ``n_example`` count spans by status.
    """
    # Join on id and text hash so that rows with a duplicate or null id get only their own spans.
    join_key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("body"))
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "doc_id", join_key
    )
    rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    start = F.when(rank <= len(GENERIC_DETECTORS), F.col("match_start")).otherwise(
        F.col("start")
    )
    span = F.struct(start.alias("start"), rank.alias("rank"), "end", "kind", "status")
    secrets = (
        find_secrets(docs, "doc_id.id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("found"))
    )
    spans = F.coalesce("found", F.array())

    def count_spans(field: str, value: str) -> Column:
        return (
            F.size(F.filter(spans, lambda s: s[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(span_array, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    generic_spans = F.filter(spans, lambda s: s.rank <= len(GENERIC_DETECTORS))
    all_docs = docs.select("doc_id").join(secrets, "doc_id", "left")
    return all_docs.select(
        F.col("doc_id.id").alias("doc_id"),
        *(count_spans("kind", detector.kind) for detector in GENERIC_DETECTORS),
        F.sha2(format_spans(generic_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans("status", "live"),
        count_spans("status", "example"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist_path: str | None = None
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to a blocklist (text files, one entry per line)."""
    schema = "rule string, verdict string"
    folder = resolve_output_folder(spark, None)
    if blocklist_path:
        block_rules = spark.read.text(blocklist_path).selectExpr(
            "trim(value) AS rule", "'block' AS verdict"
        )
    else:
        block_rules = create_local_dataframe(
            spark, ((domain, "block") for domain in BLOCKED_DOMAINS), schema
        )
    site_rules = RuleIndex.build(
        create_local_dataframe(spark, SITE_RULES.items(), schema),
        f"{folder}/site_rules",
    )
    blocklist = RuleIndex.build(block_rules, f"{folder}/blocklist")
    results = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"),
        site_rules,
        blocklist,
    )
    return results.select("page_id", "host", "path", "rule", "verdict", "listed_as")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``archives``, then read them back and return one row per record."""
    folder = f"{resolve_output_folder(spark, out_dir)}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    fields = F.col("fields")
    declared_bytes = F.col("http_fields")["content-length"].cast("bigint")
    payload_bytes = F.when(F.col("record_type") == "revisit", declared_bytes).otherwise(
        F.length("payload")
    )
    return read_warc(spark, folder).select(
        fields[PAGE_FIELD.lower()].cast("bigint").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        fields[ORIGINAL_FIELD.lower()].cast("bigint").alias("refers_to"),
        "url",
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Build a corpus-sized mix and report the words taken from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    usage = mix_sources(docs, weights).usage(docs)
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matching benchmark items and longest overlap in words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    metrics = (
        F.count_distinct("item_id").alias("n_items"),
        F.max("n_words").alias("longest_overlap"),
    )
    all_docs = docs.select("doc_id").join(
        overlaps.groupBy("doc_id").agg(*metrics), "doc_id", "left"
    )
    contaminated = F.col("longest_overlap").isNotNull().alias("contaminated")
    counts = (
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("n_items", "longest_overlap")
    )
    return all_docs.select("doc_id", contaminated, *counts)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, with its highest template coverage as the score.

    The base columns cover key phrase matches only: their count, first and last start positions, and labels.
    """

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans.label)), ",")

    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span.template < len(KEY_PHRASES))
    return scan_licences(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans.first_word).alias("first_word"),
        F.array_max(base_spans.first_word).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans.coverage), F.lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, returning the remaining text and the dropped lines."""
    stripped = strip_recurring_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return stripped.select(
        "doc_id", "text", F.size("dropped_lines").alias("n_dropped"), "dropped_lines"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, identified by its lowest id, and flag the document to keep."""
    classes = find_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return classes.selectExpr("doc_id", "class_id", "doc_id = class_id AS keep")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch per document that can be stored and later compared or merged without the text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", Sketcher().sketch(F.col("text")).alias("sketch"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight relative to the clean labelled documents, and whether it is sampled."""
    return resample(
        read_corpus_table(spark, data_dir, "documents"), clean_labels(spark, data_dir)
    )


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels and flag high-quality documents that are not marked toxic as ``good``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.selectExpr("doc_id", "quality = 1 AND NOT toxic <=> 1 AS good")
