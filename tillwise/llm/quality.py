"""Select high-quality text by importance resampling with hashed n-gram models (DSIR; Xie et al., 2023).

Two bag-of-n-gram models are fitted: a target model on documents labelled good, and a raw model on the whole corpus.
A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and
taking the top k gives a weighted sample of k documents without replacement.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import select_arrow_texts, anti_join_documents
from tillwise.llm.words import TokenizedTexts, split_batches, words_and_signs
from tillwise.operators.ranking import order_statistic
from tillwise.sources.storage import truncate_lineage

# Counts are aggregated across tasks in this many slices, interleaved to avoid skew.
_NUM_SLICES = 512
_COUNTS_SCHEMA = "slice bigint, counts array<bigint>"


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for the two n-gram models and for sampling.

    ``token_bits``, ``pair_bits``: log2 of the number of hash buckets for unigrams and bigrams. Rare unigrams can be
    informative and need more buckets; bigrams matter only when they are frequent.
    ``tolerance``: the factor by which the target model is shrunk towards the raw model, so that n-grams that are
    missing or slightly overrepresented in a small target set by chance carry no weight.
    ``standard_tokens``: the length that document weights are normalized to; a lower value makes sampling more random.
    ``neutral_tokens``: zero-weight pseudo-tokens added to each document, so one outlier can't dominate a short one.
    ``max_target_documents``: the maximum number of labelled documents used to fit the target model.
    ``held_out_share``: the fraction of good documents held out from the target set in order to choose k.
    ``loss_cost``: the cost of dropping a good document, relative to keeping a bad one.
    """

    token_bits: int = 20
    pair_bits: int = 16
    tolerance: float = 3.0
    standard_tokens: int = 1000
    neutral_tokens: int = 100
    max_target_documents: int = 500_000
    held_out_share: float = 0.25
    loss_cost: float = 2.0
    seed: int = 0


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    settings: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Score all documents and sample ``k``, returning doc_id, n_tokens, log_weight and keep for every document.

    ``labels`` has ``doc_id`` and the boolean ``good`` for a subset of documents. Null labels are ignored, and a
    document with conflicting labels is treated as bad. By default, k is the number of documents above the threshold
    that best separates the bad documents from the held-out good ones, or all documents if either group is empty.

    Tokens are case-sensitive runs of alphanumeric characters or of other visible characters. Null, empty and blank
    texts have a null weight and are never kept. The noise is derived from the id and the seed, so results are
    deterministic; ties go to the lower id. Rows with a null ``doc_id`` are dropped, rows with the same id count once,
    and other columns are ignored.
    """
    texts = select_arrow_texts(docs).filter(F.col("doc_id").isNotNull())
    doc_labels = (
        labels.select("doc_id", "good")
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_and("good").alias("good"))
    )
    doc_labels = truncate_lineage(
        doc_labels.withColumn("lot", _hash_uniform("labels", settings.seed))
    )
    is_train = F.col("good") & (F.col("lot") >= settings.held_out_share)
    target = (
        doc_labels.filter(is_train)
        .orderBy("lot", "doc_id")
        .limit(settings.max_target_documents)
        .select("doc_id")
    )

    weights = truncate_lineage(
        _compute_log_weights(
            texts,
            _compute_log_ratios(*_count(texts, target, settings), settings),
            settings,
        )
    )
    if k is None:
        k = weights.filter(
            F.col("log_weight")
            >= _find_best_threshold(weights, doc_labels.filter(~is_train), settings)
        ).count()
    return weights.withColumn("keep", _is_in_gumbel_top_k(weights, k, settings.seed))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the documents selected by ``resample``. All columns, and rows with a null ``doc_id``, are preserved."""
    return anti_join_documents(
        docs, resample(docs, labels, settings=settings).filter(~F.col("keep"))
    )


def _hash_ngrams(
    tokens: TokenizedTexts, settings: ResamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    unigrams = (tokens.hashes >> np.uint64(64 - settings.token_bits)).view(np.int64)
    bigrams = (tokens.grams([0, 1])[:-1] >> np.uint64(64 - settings.pair_bits)).view(
        np.int64
    )
    # Repeated-token bigrams share a bucket: each is too rare to learn from, but together they signal keyword stuffing.
    bigrams[tokens.hashes[1:] == tokens.hashes[:-1]] = 0
    same_text = tokens.texts[1:] == tokens.texts[:-1]
    buckets = np.concatenate([unigrams, bigrams[same_text] + 2**settings.token_bits])
    return buckets, np.concatenate([tokens.texts, tokens.texts[1:][same_text]])


def _count(
    texts: DataFrame, target: DataFrame, settings: ResamplingConfig
) -> np.ndarray:
    """Count n-grams per hash bucket for all texts and for the target texts in a single pass."""
    size = 2 * (2**settings.token_bits + 2**settings.pair_bits)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size // 2), np.int64)
        for batch in split_batches(batches):
            buckets, text_ids = _hash_ngrams(words_and_signs(batch["text"]), settings)
            np.add.at(counts[0], buckets, 1)
            np.add.at(
                counts[1],
                buckets[np.asarray(batch["in_target"].is_valid())[text_ids]],
                1,
            )
        yield from _batch_nonzero_slices(counts.reshape(-1, _NUM_SLICES).T)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((_NUM_SLICES, size // _NUM_SLICES), np.int64)
        for batch in batches:
            rows = batch["counts"].flatten().to_numpy().reshape(-1, size // _NUM_SLICES)
            for slice_id, row in zip(batch["slice"].to_pylist(), rows):
                counts[slice_id] += row
        return counts

    flagged_texts = texts.join(
        F.broadcast(target.withColumn("in_target", F.lit(True))), "doc_id", "left"
    )
    partial_counts = flagged_texts.mapInArrow(
        count_partition, _COUNTS_SCHEMA
    ).repartition("slice")
    totals = partial_counts.mapInArrow(
        lambda batches: _batch_nonzero_slices(merge_counts(batches)), _COUNTS_SCHEMA
    )
    return merge_counts(totals.toArrow().to_batches()).T.reshape(2, -1)


def _batch_nonzero_slices(slices: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the slices that have any nonzero count, in batches of about a megabyte."""
    for slice_ids in itertools.batched(np.flatnonzero(slices.any(axis=1)), 32):
        yield pa.record_batch(
            {"slice": slice_ids, "counts": [slices[slice_id] for slice_id in slice_ids]}
        )


def _compute_log_ratios(
    raw_counts: np.ndarray, target_counts: np.ndarray, settings: ResamplingConfig
) -> np.ndarray:
    """Return each bucket's log ratio of target to raw probability, with add-one smoothing and soft thresholding."""
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log((target_counts + 1) / (expected_counts + 1))
    log_tolerance = math.log(settings.tolerance)
    return log_ratios - np.clip(log_ratios, -log_tolerance, log_tolerance)


def _compute_log_weights(
    texts: DataFrame, log_ratios: np.ndarray, settings: ResamplingConfig
) -> DataFrame:
    model = texts.sparkSession.sparkContext.broadcast(log_ratios)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = words_and_signs(batch["text"])
            buckets, text_ids = _hash_ngrams(tokens, settings)
            totals = np.bincount(text_ids, model.value[buckets], len(batch))
            lengths = np.maximum(tokens.counts + settings.neutral_tokens, 1)
            weights = pa.array(
                settings.standard_tokens * totals / lengths, mask=tokens.counts == 0
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.counts,
                    "log_weight": weights,
                }
            )

    scored = texts.mapInArrow(
        score_partition, "doc_id bigint, n_tokens bigint, log_weight double"
    )
    return scored.groupBy("doc_id").agg(
        F.max("n_tokens").alias("n_tokens"), F.min("log_weight").alias("log_weight")
    )


def _find_best_threshold(
    weights: DataFrame, held_out_labels: DataFrame, settings: ResamplingConfig
) -> float:
    """Return the lowest integer log weight threshold with minimal cost. Only a histogram is collected to the driver."""
    binned = (
        weights.dropna()
        .join(held_out_labels, "doc_id")
        .groupBy(F.floor("log_weight").alias("step"))
    )
    histogram = sorted(
        binned.agg(F.count_if("good"), F.count_if(~F.col("good"))).collect()
    )
    bins, good_counts, bad_counts = np.array(histogram, float).reshape(-1, 3).T
    if not good_counts.any():
        return -math.inf
    gains = np.cumsum(
        bad_counts - settings.loss_cost * good_counts / settings.held_out_share
    )
    return float(bins[gains.argmax()] + 1) if gains.max() > 0 else -math.inf


def _is_in_gumbel_top_k(weights: DataFrame, k: int, seed: int) -> Column:
    """Return whether a row is in the top k by Gumbel-perturbed weight. The cutoff is found without a global sort."""
    rank = F.log(-F.log(_hash_uniform("noise", seed))) - F.col("log_weight")
    ranked = weights.dropna().withColumn("rank", rank)
    cutoff = order_statistic(
        ranked, ["rank", "doc_id"], F.floor("rank"), lambda n_rows: min(k, n_rows)
    )
    if cutoff is None:
        return F.lit(False)
    return F.coalesce(
        (rank < cutoff.rank)
        | ((rank == cutoff.rank) & (F.col("doc_id") <= cutoff.doc_id)),
        F.lit(False),
    )


def _hash_uniform(salt: str, seed: int) -> Column:
    """Hash ``doc_id`` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    digest = F.xxhash64(F.col("doc_id").cast("bigint"), F.lit(f"{salt}:{seed}"))
    return (F.shiftrightunsigned(digest, 12) + 0.5) / 2.0**52
