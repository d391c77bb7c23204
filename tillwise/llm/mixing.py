"""Mix sources to target weights as shards of fixed-length blocks, using only built-in SQL functions.

Each source's words are concatenated and split into numbered blocks. Every output shard samples how many of its slots
each source fills. A source's draws are numbered consecutively across shards and mapped through a pseudorandom
permutation of its block indices, with a new permutation per epoch. Blocks are then joined to slots by index. As a
result, no block repeats within an epoch, and only ids and offsets are shuffled until the final step, when the texts
are shuffled once to the task that assembles their blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.corpus import TEXT_KEY, select_with_text_key, coalesce_empty
from tillwise.llm.expressions import bisect_right, int_div, let, permute_index
from tillwise.operators.joins import lookup_join
from tillwise.sources.storage import truncate_lineage
from tillwise.sources.tables import collect_model, create_local_dataframe

_BLANK = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
# Number of buckets used to parallelize the prefix sums within a source.
_STRETCHES = 1024
_PLACEMENT_COLUMNS = ("shard", "slot", "source", "epoch")
# Maximum input size of a block assembly task, and the per-document overhead of ids and offsets.
_TASK_BYTES, _ROW_BYTES = 64 << 20, 200
# Buckets are subdivided into id ranges so that a source can have more tasks than buckets.
_ID_RANGES = 256

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class ShardLayout:
    """Words per block, blocks per shard, and the seed for all sampling."""

    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A plan that assigns word ranges of documents to output blocks.

    ``documents`` has doc_id, source, size and n_bytes, plus the per-source columns source_size and target.
    Each row of ``pieces`` places ``n_words`` words of ``doc_id``, starting at ``first_word``, at ``position`` in the
    block identified by ``shard`` and ``slot``. It also has the ``source``, the ``epoch`` (pass over the source),
    ``body`` (a hash of the text at planning time) and ``opener`` (the id of the block's first document).
    """

    documents: DataFrame
    pieces: DataFrame
    layout: ShardLayout = ShardLayout()

    def usage(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``documents`` with n_bytes replaced by ``taken``, the number of words used, including repeats.

        If the input ``docs`` are given, assemble the blocks and count their words. Otherwise sum the planned counts.
        """
        pieces = self.pieces
        if docs is not None:
            parts = self._filled(docs).select(F.inline("parts"))
            pieces = parts.withColumn("n_words", F.regexp_count("text", F.lit(_WORD)))
        word_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        # These rows compress so well that size-based partitioning would leave the whole sort to a few tasks.
        documents = self.documents.drop("n_bytes").repartition(
            _get_shuffle_partitions(word_counts), "doc_id"
        )
        return documents.join(word_counts, "doc_id", "left").fillna(0, "taken")

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Assemble the blocks from ``docs``, returning shard, slot, source, epoch, n_words, doc_ids and text.

        Whitespace within a document is preserved, and documents are separated by a blank line.
        """
        last_part = F.element_at("parts", -1)
        return self._filled(docs).select(
            *_PLACEMENT_COLUMNS,
            (last_part.position + last_part.n_words).alias("n_words"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.array_join("parts.text", "\n\n").alias("text"),
        )

    def _filled(self, docs: DataFrame) -> DataFrame:
        """Return each block's placement columns and its sorted ``parts`` (position, doc_id, n_words, text).

        The join key and both grouping keys include ``task``, so they need no additional shuffle.
        """

        def slice_pieces(words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                text = F.array_join(
                    F.slice(words, piece.first_word + 1, piece.n_words), ""
                )
                return piece.withField("text", F.btrim(text, F.lit(" \t\n\v\f\r")))

            return F.transform("pieces", with_text)

        texts, pieces = _copartition_by_block(self, docs)
        join_keys = ["task", *TEXT_KEY]
        piece = F.struct(*_PLACEMENT_COLUMNS, "position", "first_word", "n_words")
        doc_pieces = pieces.groupBy(join_keys).agg(
            F.collect_list(piece).alias("pieces")
        )
        words = F.regexp_extract_all(coalesce_empty(), F.lit(f"{_WORD}{_BLANK}*"), 0)
        # Each task has few pieces, so a shuffle hash join can stream the texts instead of sorting them.
        sliced = texts.join(doc_pieces.hint("shuffle_hash"), join_keys).select(
            "task", "doc_id", F.inline(let(words, slice_pieces))
        )
        parts = F.sort_array(
            F.collect_set(F.struct("position", "doc_id", "n_words", "text"))
        ).alias("parts")
        return sliced.groupBy("task", *_PLACEMENT_COLUMNS).agg(parts).drop("task")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    layout: ShardLayout = ShardLayout(),
) -> MixPlan:
    """Plan a mix of ``fraction`` times the total word count, sampling sources in proportion to their weights.

    ``weights`` is either a mapping from source to weight (0 if absent) or a sequence cycled over the sources in code
    point order, nulls last. Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed to the
    others by weight. Each source contributes its target rounded to a whole word, so its last draw is truncated; the
    only other partial blocks are those at the end of a source. The plan depends on the rows and the seed, not on row
    order or partitioning.

    Words are delimited by ASCII whitespace; null and empty texts have none. Null is treated as a regular source.
    Rows with a null ``doc_id`` are dropped, duplicate ids keep only the longest text, and other columns are ignored.
    The sources are collected to the driver, so inputs with more sources than the model table limit are rejected.
    """
    size = F.regexp_count(coalesce_empty(), F.lit(_WORD)).cast("bigint").alias("size")
    n_bytes = F.octet_length(coalesce_empty()).alias("n_bytes")
    doc_stats = select_with_text_key(
        docs.filter(F.col("doc_id").isNotNull()), size, "source", n_bytes
    )
    longest = F.max(F.struct("size", "source", "body", "n_bytes")).alias("longest")
    doc_sizes = truncate_lineage(
        doc_stats.groupBy("doc_id").agg(longest).select("doc_id", "longest.*")
    )

    totals = collect_model(doc_sizes.groupBy("source").agg(F.sum("size").alias("size")))
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in totals]
    source_sizes = [row.size for row in totals]
    limits = [max_epochs * n_words for n_words in source_sizes]
    targets = allocate_capped_quotas(
        fraction * sum(source_sizes), _resolve_weights(names, weights), limits
    )
    n_draws = [
        _count_draws(round(target), n_words, layout.block_words)
        for target, n_words in zip(targets, source_sizes)
    ]

    schema = f"stream int, {doc_sizes.select('source').schema.toDDL()}, source_size bigint, target double, quota bigint"
    source_rows = zip(
        itertools.count(), names, source_sizes, targets, map(round, targets)
    )
    sources = F.broadcast(
        create_local_dataframe(docs.sparkSession, source_rows, schema)
    )
    documents = doc_sizes.withColumnRenamed("source", "name").join(
        sources, F.expr("name <=> source")
    )
    slots = _choose_blocks(
        _draw_sources(docs.sparkSession, n_draws, layout).join(sources, "stream"),
        layout,
    )
    pieces = (
        _pack_blocks(documents, layout)
        .join(slots, ["stream", "block"])
        .filter("position < length")
    )
    n_words = (
        F.least("n_words", F.col("length") - F.col("position"))
        .cast("int")
        .alias("n_words")
    )
    first_doc_id = (
        F.min_by("doc_id", "position")
        .over(Window.partitionBy("stream", "block"))
        .alias("opener")
    )
    return MixPlan(
        documents.select(
            "doc_id", "source", "size", "n_bytes", "source_size", "target"
        ),
        pieces.select(
            "shard",
            "slot",
            "source",
            "epoch",
            "position",
            *TEXT_KEY,
            "first_word",
            n_words,
            first_doc_id,
        ),
        layout,
    )


def allocate_capped_quotas(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, capping each quota at its limit and redistributing the excess by weight."""
    quotas = [0.0] * len(weights)
    eligible = sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: limits[i] / weights[i],
    )
    remaining_weights = list(
        itertools.accumulate(weights[i] for i in reversed(eligible))
    )
    for i in eligible:
        quotas[i] = float(min(limits[i], total * weights[i] / remaining_weights.pop()))
        total -= quotas[i]
    return quotas


def _resolve_weights(names: Sequence[str | None], weights: Weights) -> list[float]:
    if isinstance(weights, Mapping):
        return [weights.get(name, 0) for name in names]
    return list(itertools.islice(itertools.cycle(weights), len(names)))


def _count_draws(quota: int, source_size: int, block_words: int) -> int:
    epochs, remainder = divmod(quota, source_size or 1)
    return epochs * math.ceil(source_size / block_words) + math.ceil(
        remainder / block_words
    )


def _draw_sources(
    spark: SparkSession, n_draws: Sequence[int], layout: ShardLayout
) -> DataFrame:
    """Assign each ``slot`` a ``shard``, a source index (``stream``) and a ``draw`` index within that source.

    Slot indices are permuted, and each source owns a range of permuted indices as long as its draw count. Per-shard
    source counts are thus multinomial, conditioned on their totals. Without that conditioning, a small source would
    miss its target by a wide margin.
    """
    slot = F.col("slot")
    cumulative_draws = list(itertools.accumulate(n_draws))
    permuted_slot = permute_index(slot, F.lit(sum(n_draws)), F.lit(layout.seed))
    source_index = let(
        permuted_slot, lambda index: bisect_right(cumulative_draws, index)
    )
    slots = spark.range(sum(n_draws)).toDF("slot")
    assignments = slots.select(
        slot,
        int_div(slot, layout.shard_blocks).alias("shard"),
        source_index.alias("stream"),
    )
    counts = assignments.groupBy("shard", "stream").agg(
        F.count("*").alias("count"), F.sort_array(F.collect_list(slot)).alias("slots")
    )
    shards_per_bucket = sum(n_draws) // (layout.shard_blocks * _STRETCHES) + 1
    offsets = _with_offsets(
        truncate_lineage(counts),
        int_div(F.col("shard"), shards_per_bucket),
        "shard",
        "count",
    )
    exploded = offsets.select(
        "shard", "stream", "offset", F.posexplode("slots").alias("turn", "slot")
    )
    return exploded.selectExpr("shard", "slot", "stream", "offset + turn AS draw")


def _choose_blocks(draws: DataFrame, layout: ShardLayout) -> DataFrame:
    """Materialize each draw's ``epoch``, ``block`` and ``length``. A source's partial block is last in every epoch."""
    block_words = layout.block_words
    source_size = F.col("source_size")
    n_full = int_div(source_size, block_words)
    n_blocks = int_div(source_size + (block_words - 1), block_words)
    # Draws are small but need many hashes each, so size-based partitioning would use too few tasks.
    repartitioned = draws.repartition(_get_shuffle_partitions(draws), "slot")
    indexed = repartitioned.withColumns(
        {"epoch": int_div(F.col("draw"), n_blocks), "place": F.col("draw") % n_blocks}
    )
    epoch, index = F.col("epoch"), F.col("place")
    permuted = permute_index(index, n_full, F.lit(layout.seed), F.col("stream"), epoch)
    length = F.least(
        F.lit(block_words),
        F.least(source_size, F.col("quota") - epoch * source_size)
        - index * block_words,
    )
    block = F.when(index < n_full, permuted).otherwise(index).alias("block")
    return truncate_lineage(
        indexed.select(
            "shard", "slot", "stream", "source", epoch, block, length.alias("length")
        )
    )


def _pack_blocks(documents: DataFrame, layout: ShardLayout) -> DataFrame:
    """Pack each source's documents into numbered blocks in a seeded order, returning a row per document and block."""
    block_words = layout.block_words
    bucket = _packing_bucket("doc_id", layout)
    offsets = _with_offsets(
        documents.filter("size > 0").select(*TEXT_KEY, "stream", "size"),
        bucket,
        "doc_id",
        "size",
    )
    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    piece_end = F.least(end, block_start + block_words)
    return offsets.withColumn(
        "block",
        F.explode(
            F.sequence(int_div(start, block_words), int_div(end - 1, block_words))
        ),
    ).select(
        "stream",
        "block",
        *TEXT_KEY,
        (piece_start - block_start).cast("int").alias("position"),
        (piece_start - start).cast("int").alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
    )


def _packing_bucket(id_column: str, layout: ShardLayout) -> Column:
    """Return a document's seeded hash bucket. Each source's documents are packed in order of bucket, then id."""
    return F.pmod(F.xxhash64(id_column, F.lit(layout.seed)), F.lit(_STRETCHES))


def _copartition_by_block(
    plan: MixPlan, docs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition the texts and pieces by a new ``task`` column so that no block spans two tasks.

    Each task gets a contiguous range of documents in packing order, and the blocks that start with them. Only the
    last of those blocks can contain documents of a later task; these boundary documents are replicated to both tasks.
    """
    task_ranges, n_tasks = _allocate_source_partitions(plan.documents)
    quantiles = [i / _ID_RANGES for i in range(1, _ID_RANGES)]
    id_bounds = plan.documents.agg(
        F.percentile_approx(F.col("doc_id").try_cast("bigint"), quantiles, _ID_RANGES)
    ).first()[0]

    def get_task_id(id_column: str) -> Column:
        id_range = bisect_right(id_bounds or [], F.col(id_column).try_cast("bigint"))
        relative_position = (
            _packing_bucket(id_column, plan.layout) + id_range / _ID_RANGES
        ) / _STRETCHES
        return (F.col("start") + F.col("span") * relative_position).cast("int")

    doc_task = get_task_id("doc_id")
    same_source = F.expr("name <=> source")
    assigned = plan.pieces.join(task_ranges, same_source).withColumns(
        {"task": get_task_id("opener"), "own": doc_task}
    )
    pieces = truncate_lineage(assigned.drop("opener", *task_ranges.columns))
    # Only a document's first block can start with another document, so it is replicated to at most one other task.
    boundary_docs = (
        pieces.filter("task != own").selectExpr("doc_id", "task AS host").distinct()
    )
    texts = lookup_join(
        select_with_text_key(docs, "text", "source"),
        truncate_lineage(boundary_docs),
        ["doc_id"],
        "left",
    )
    tasks = F.explode(F.array_compact(F.array(doc_task, "host"))).alias("task")
    texts = texts.join(task_ranges, same_source).select(*TEXT_KEY, "text", tasks)
    return texts.repartitionById(n_tasks, "task"), pieces.repartitionById(
        n_tasks, "task"
    )


def _allocate_source_partitions(documents: DataFrame) -> tuple[DataFrame, int]:
    """Allocate tasks to sources with a positive target, in proportion to the larger of their input and output bytes.

    Returns each source's ``name``, ``start`` and ``span``, in fractional tasks, and the total number of tasks.
    """
    epochs = F.greatest(F.col("target") / F.col("source_size"), F.lit(1))
    load = F.sum((F.col("n_bytes") + _ROW_BYTES) * epochs).alias("load")
    sources = collect_model(documents.filter("target > 0").groupBy("source").agg(load))
    total_bytes = sum(row.load for row in sources)
    # A task holds its text twice, as pieces and as blocks, so limit it to half the usual partition size.
    n_tasks = max(
        2 * _get_shuffle_partitions(documents), math.ceil(total_bytes / _TASK_BYTES)
    )
    spans = [n_tasks * row.load / total_bytes for row in sources]
    task_ranges = zip(
        (row.source for row in sources), itertools.accumulate(spans, initial=0.0), spans
    )
    schema = f"{documents.selectExpr('source AS name').schema.toDDL()}, start double, span double"
    return (
        F.broadcast(
            create_local_dataframe(documents.sparkSession, task_ranges, schema)
        ),
        n_tasks,
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_offsets(df: DataFrame, bucket: Column, order: str, size: str) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per source, without moving a whole source to one task."""

    def exclusive_prefix_sum(
        column: str, partition_by: list[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - F.col(column)

    keys = ["stream", "stretch"]
    df = df.withColumn("stretch", bucket)
    bucket_totals = df.groupBy(*keys).agg(F.sum(size).alias("total"))
    bucket_offsets = bucket_totals.select(
        *keys, exclusive_prefix_sum("total", ["stream"], "stretch").alias("start")
    )
    return df.join(bucket_offsets, keys).withColumn(
        "offset", F.col("start") + exclusive_prefix_sum(size, keys, order)
    )
