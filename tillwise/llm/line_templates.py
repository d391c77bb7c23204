"""Remove boilerplate lines, including those with varying dates, counts or names, using built-in SQL functions only.

Lines are parsed like log messages, with a fixed-depth tree (Drain; He et al., 2017). Tokens containing a digit are
masked. The token count and leading tokens then determine a leaf, within which the remaining fields are compared.
Instead of merging a leaf's lines sequentially as a streaming parser would, this module counts field values across the
leaf's distinct lines and treats each line's rarest fields as variables. This is order-independent and never puts a
large leaf in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    TEXT_KEY,
    select_with_text_key,
    coalesce_empty,
    pack_row,
    unpack_row,
)
from tillwise.llm.expressions import let
from tillwise.operators.joins import salted_join
from tillwise.sources.storage import truncate_lineage

_MASK = "<*>"
# Leaves with up to this many lines are aggregated in one task, and larger ones across tasks. The result is the same.
_SMALL_LEAF = 64
# Maximum Bloom filter size in 64-bit words. Overfilling the filter only raises its false positive rate.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for extracting line templates and classifying them as boilerplate.

    The first ``depth`` tokens select the leaf. Every later token is a field, regardless of line length, and up to
    ``variable_share`` of the fields may vary.
    A template is recurring if it appears in at least ``min_documents`` documents. Templates with more than
    ``long_tokens`` tokens are unlikely to match by chance, so they only need ``min_long_documents``. Documents with
    identical text count once, so exact duplicates are left for deduplication instead of being emptied.
    """

    depth: int = 2
    variable_share: float = 1 / 3
    min_documents: int = 3
    long_tokens: int = 50
    min_long_documents: int = 2


def find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return one row per line that matches a recurring template.

    The columns are doc_id, body, line (zero-based), template, variables, n_documents and in_first. ``body`` is a hash
    of the full text that distinguishes rows sharing an id. ``template`` is also a hash, and ``variables`` lists the
    indices of its variable fields. ``in_first`` flags lines from the lowest-id text containing the template.

    Lines are split on line feeds, and whitespace between tokens is ignored. Blank lines and lines repeated only within
    one text never count as recurring. Mostly numeric lines skip digit masking. Null and empty texts have no lines,
    rows with a null ``doc_id`` are excluded, duplicate rows produce duplicate output, and other columns are ignored.
    """

    def meets_threshold(count_col: str) -> Column:
        return (F.col(count_col) >= config.min_documents) | (
            F.col("is_long") & (F.col(count_col) >= config.min_long_documents)
        )

    lines = truncate_lineage(_parse_lines(docs, config))
    leaf_stats = lines.groupBy("leaf", "is_long").agg(
        F.count("*").alias("n"), (F.min("variant") < F.max("variant")).alias("varies")
    )
    candidates = truncate_lineage(
        salted_join(
            lines.drop("is_long"), leaf_stats.filter(meets_threshold("n")), ["leaf"]
        )
    )

    templates = truncate_lineage(
        _assign_templates(
            _hash_variant_fields(docs, candidates.filter("varies"), config), config
        )
    )
    joined = salted_join(
        candidates.select("doc_id", "line", "body", "is_long", "variant"),
        templates,
        ["variant"],
        "left",
    )
    template_exprs = (
        "coalesce(template, variant) AS template",
        "coalesce(variables, array()) AS variables",
    )
    templated_lines = truncate_lineage(
        joined.selectExpr("doc_id", "line", "body", "is_long", *template_exprs)
    )

    template_docs = templated_lines.groupBy("template", "is_long", "body").agg(
        F.min("doc_id").alias("doc_id")
    )
    template_stats = template_docs.groupBy("template", "is_long").agg(
        F.count("*").alias("n_documents"),
        F.min(F.struct(TEXT_KEY)).body.alias("first_body"),
    )
    recurring = salted_join(
        templated_lines.drop("is_long"),
        template_stats.filter(meets_threshold("n_documents")),
        ["template"],
    )
    in_first_expr = "body = first_body AS in_first"
    return recurring.selectExpr(
        "doc_id", "body", "line", "template", "variables", "n_documents", in_first_expr
    )


def find_recurring_templates(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Summarise ``find_recurring_lines`` as template, n_documents and a human-readable ``pattern``."""
    examples = find_recurring_lines(docs, config).groupBy("template", "n_documents")
    examples = examples.agg(
        F.min(F.struct(*TEXT_KEY, "line", "variables")).alias("first")
    )
    texts = examples.select("template", "n_documents", "first.*").join(
        select_with_text_key(docs, "text"), TEXT_KEY
    )

    def format_pattern(tokens: Column) -> Column:
        def mask_variable(token: Column, idx: Column) -> Column:
            return F.when(
                F.array_contains("variables", idx - config.depth), _MASK
            ).otherwise(token)

        return F.array_join(F.transform(tokens, mask_variable), " ")

    pattern = let(
        F.get(F.split("text", "\n"), "line"),
        lambda line: let(_masked_tokens(line), format_pattern),
    )
    return texts.groupBy("template", "n_documents").agg(F.min(pattern).alias("pattern"))


def strip_recurring_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove recurring lines from each row's ``text`` and record their line numbers in ``dropped_lines``.

    With ``keep_first``, each template is kept in the first text containing it, so its content isn't lost entirely.
    Null texts stay null, texts with every line removed become empty, and rows with a null ``doc_id`` are unchanged.
    Different texts sharing an id are stripped separately. An existing ``dropped_lines`` column is replaced; all other
    columns pass through.
    """
    lines = find_recurring_lines(docs, config)
    lines_to_drop = lines.filter(~F.col("in_first")) if keep_first else lines
    per_document = lines_to_drop.groupBy(TEXT_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("dropped")
    )
    joined = select_with_text_key(docs, pack_row()).join(per_document, TEXT_KEY, "left")
    text = F.col("row.text")
    dropped = F.col("dropped")

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped
        )
        return F.array_join(
            F.transform(remaining_indices, lambda idx: F.get(all_lines, idx)), "\n"
        )

    stripped = F.when(dropped.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
    return unpack_row(
        joined, text=stripped, dropped_lines=F.coalesce(dropped, F.array())
    )


def _lines(docs: DataFrame) -> DataFrame:
    keyed_docs = select_with_text_key(docs.filter(F.col("doc_id").isNotNull()), "text")
    return keyed_docs.select(
        *TEXT_KEY,
        F.posexplode(F.split(coalesce_empty(), "\n")).alias("line", "content"),
    )


def _parse_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Reduce each line to hashes of its document text (``body``), its ``leaf`` and its tokens (``variant``)."""

    def build_signature(tokens: Column) -> Column:
        n_tokens = F.size(tokens)
        signature = F.struct(
            F.xxhash64(n_tokens, F.slice(tokens, 1, config.depth)).alias("leaf"),
            F.xxhash64(tokens).alias("variant"),
            (n_tokens > config.long_tokens).alias("is_long"),
        )
        return F.when(n_tokens > 0, F.array(signature))

    return _lines(docs).select(
        *TEXT_KEY,
        "line",
        F.inline(let(_masked_tokens(F.col("content")), build_signature)),
    )


def _hash_variant_fields(
    docs: DataFrame, lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Re-read the distinct ``lines`` and hash each field, returning variant, leaf, ``n`` (leaf size) and ``fields``.

    Few lines need field hashes. A broadcast Bloom filter selects them during the scan, so no text is shuffled.
    """

    def hash_fields(tokens: Column) -> Column:
        fields = F.transform(
            F.slice(tokens, config.depth + 1, F.size(tokens)),
            lambda token: F.hash(token),
        )
        return F.array(
            F.struct(F.xxhash64(tokens).alias("variant"), fields.alias("fields"))
        )

    key = F.col("key")
    location_hash = F.xxhash64("body", "line")
    variant_keys = truncate_lineage(
        lines.groupBy("variant", "leaf", "n").agg(F.min(location_hash).alias("key"))
    )
    word_idx = F.shiftrightunsigned(key, 18) % min(
        variant_keys.count() // 4 + 1, _FILTER_WORDS
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = variant_keys.groupBy(word_idx.alias("address")).agg(
        F.bit_or(bitmask).alias("word")
    )
    might_contain = (word_idx == F.col("address")) & (
        bitmask.bitwiseAND(F.col("word")) == bitmask
    )
    candidates = (
        _lines(docs)
        .withColumn("key", location_hash)
        .join(F.broadcast(bloom_filter), might_contain, "semi")
    )
    field_hashes = candidates.select(
        F.inline(let(_masked_tokens(F.col("content")), hash_fields))
    )
    return truncate_lineage(
        field_hashes.distinct().join(variant_keys.drop("key"), "variant")
    )


def _masked_tokens(line: Column) -> Column:
    def has_digit(text: Column) -> Column:
        return text.rlike("[0-9]")

    def mask(tokens: Column) -> Column:
        mostly_words = 2 * F.size(F.filter(tokens, has_digit)) <= F.size(tokens)
        masked = F.transform(
            tokens, lambda token: F.when(has_digit(token), _MASK).otherwise(token)
        )
        return F.when(has_digit(line) & mostly_words, masked).otherwise(tokens)

    return let(F.regexp_extract_all(line, F.lit(r"\S+"), 0), mask)


def _assign_templates(variants: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign each distinct line a ``template`` hash computed from its leaf and all but its rarest fields."""
    field_keys = ["leaf", "place", "field"]
    is_small = F.col("n") <= _SMALL_LEAF
    exploded_cols = ("leaf", "variant", F.posexplode("fields").alias("place", "field"))
    # Repartition small leaves by leaf so their exploded fields can be counted and regrouped without another shuffle.
    n_partitions = int(variants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small_leaf_fields = (
        variants.filter(is_small)
        .repartition(n_partitions, "leaf")
        .select(*exploded_cols)
    )
    small_leaf_fields = small_leaf_fields.withColumn(
        "support", F.count("*").over(Window.partitionBy(*field_keys))
    )
    large_leaf_fields = variants.filter(~is_small).select(*exploded_cols)
    support_counts = (
        large_leaf_fields.groupBy(*field_keys)
        .agg(F.count("*").alias("support"))
        .filter("support > 1")
    )
    large_leaf_fields = salted_join(
        large_leaf_fields, support_counts, field_keys, "left"
    ).fillna(1, "support")
    return _mask_rarest_fields(small_leaf_fields, config).union(
        _mask_rarest_fields(large_leaf_fields, config)
    )


def _mask_rarest_fields(
    fields_with_support: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    def build_template(constant_fields: Column) -> Column:
        template = F.xxhash64(
            "leaf", constant_fields.place, constant_fields.field
        ).alias("template")
        return F.array(
            F.struct(
                template,
                F.array_except("cells.place", constant_fields.place).alias("variables"),
            )
        )

    lines = fields_with_support.groupBy("leaf", "variant").agg(
        F.sort_array(F.collect_list(F.struct("place", "field", "support"))).alias(
            "cells"
        )
    )
    max_variables = F.floor(F.size("cells") * config.variable_share).cast("int")
    min_support = F.get(F.sort_array("cells.support"), max_variables)
    constant_fields = let(
        min_support,
        lambda threshold: F.filter("cells", lambda entry: entry.support >= threshold),
    )
    return lines.select("variant", F.inline(let(constant_fields, build_template)))
