"""Scan texts with a suffix automaton built from licence templates, and chain long matches into spans.

Real-world licences have names filled in and lines reworded, so they appear as several exact matches in template
order, separated by short gaps. The scan runs in a single pass without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.arrays import HashIndex
from tillwise.llm.corpus import select_arrow_texts
from tillwise.llm.licences.automaton import SuffixAutomaton
from tillwise.llm.licences.templates import TEMPLATES, Template
from tillwise.llm.words import TokenizedTexts, ascii_folded_words, split_batches
from tillwise.sources.tables import arrow_schema

SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, spans array<struct<"
    "first_word: bigint, end_word: bigint, template: int, label: string, n_covered: bigint, coverage: double>>"
)


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for accepting matches and chaining them into licence spans.

    A match must have at least ``min_match`` words or cover a shorter template entirely. Matches are chained across
    gaps of up to ``max_gap`` words in both text and template. A chain must cover ``min_coverage`` of the template.
    """

    min_match: int = 6
    max_gap: int = 20
    min_coverage: float = 0.7


class Match(NamedTuple):
    """An exact match of ``length`` words, beginning at ``start`` in the text and ``offset`` in the template."""

    start: int
    template: int
    offset: int
    length: int


class Span(NamedTuple):
    """A range ``[first_word, end_word)`` matching ``n_covered`` words of a template (``coverage`` as a fraction)."""

    first_word: int
    end_word: int
    template: int
    label: str
    n_covered: int
    coverage: float


class _Chain(NamedTuple):
    n_covered: int
    first_word: int
    end_word: int
    template_end: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    config: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and detected licence ``spans``, following ``SCAN_SCHEMA``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, and are indexed from
    0. Templates of up to ``min_match`` words are treated as phrases, and every occurrence is reported. Spans of longer
    templates are suppressed by better overlapping spans, so a notice isn't also reported as similar licences.
    Null and empty texts have no words. Rows are scanned independently, regardless of id; other columns are ignored.
    """
    scanner = LicenceScanner(templates, config)
    schema = arrow_schema(SCAN_SCHEMA)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = ascii_folded_words(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], words.counts, scanner.spans(words)], schema
            )

    return select_arrow_texts(docs).mapInArrow(scan_batches, SCAN_SCHEMA)


class LicenceScanner:
    """Licence matcher using a suffix automaton and an index from states to template end positions of long matches."""

    def __init__(self, templates: Sequence[Template], config: ChainingConfig):
        words = ascii_folded_words(
            pa.array([template.text for template in templates], pa.string())
        )
        if not templates or not words.counts.all():
            raise ValueError("there must be templates, and each needs a word")
        sequences = [
            hashes.tolist() for hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        self._chaining = config
        self._labels = [template.label for template in templates]
        self._sizes = words.counts.tolist()
        self._needed = [min(size, config.min_match) for size in self._sizes]
        self._shortest = min(self._needed)
        self._vocabulary = HashIndex(np.unique(words.hashes))
        self._automaton = SuffixAutomaton(sequences)
        self._ends: dict[int, list[tuple[int, int]]] = {}
        for template_idx, sequence in enumerate(sequences):
            for state, end in self._automaton.matching_statistics(sequence):
                for suffix, max_length in self._automaton.suffixes(state):
                    if max_length >= self._needed[template_idx]:
                        self._ends.setdefault(suffix, []).append((template_idx, end))

    def spans(self, words: TokenizedTexts) -> list[list[Span]]:
        """Return the licence spans of each text, sorted by position."""
        matches = [[] for _ in words.counts]
        for text_idx, start, word_hashes in self._familiar_stretches(words):
            matches[text_idx].extend(self.long_matches(word_hashes, start))
        spans_per_text = (
            sorted(self._chain(text_matches)) if text_matches else []
            for text_matches in matches
        )
        return [
            spans and _suppress_overlapping_spans(spans, self._chaining.min_match)
            for spans in spans_per_text
        ]

    def long_matches(self, words: Sequence[int], start_idx: int = 0) -> list[Match]:
        """Return all maximal exact matches that meet the minimum length, indexing words from ``start_idx``."""
        max_lengths = {}
        for end, (state, match_length) in enumerate(
            self._automaton.matching_statistics(words), start_idx + 1
        ):
            if match_length < self._shortest:
                continue
            lengths_by_end = {}
            for suffix, length in self._automaton.suffixes(state):
                for end_position in self._ends.get(suffix, ()):
                    lengths_by_end.setdefault(end_position, min(length, match_length))
            for (template_idx, template_end), length in lengths_by_end.items():
                if length >= self._needed[template_idx]:
                    max_lengths[end - length, template_idx, template_end - length] = (
                        length
                    )
        return [Match(*match_key, length) for match_key, length in max_lengths.items()]

    def _familiar_stretches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, start, hashes) for each long in-vocabulary run. Other words only reset the automaton."""
        in_vocab_positions = self._vocabulary.find(words.hashes)[0]
        text_indices = words.texts[in_vocab_positions]
        run_offsets = np.flatnonzero(
            np.diff(in_vocab_positions + text_indices, prepend=-2) != 1
        )
        lengths = np.diff(run_offsets, append=len(in_vocab_positions))
        run_offsets = run_offsets[lengths >= self._shortest]
        lengths = lengths[lengths >= self._shortest]
        starts = in_vocab_positions[run_offsets]
        text_indices = text_indices[run_offsets]
        runs = np.column_stack(
            [
                text_indices,
                starts - words.bounds[text_indices],
                starts,
                starts + lengths,
            ]
        )
        for text_idx, start, slice_start, slice_end in runs.tolist():
            yield text_idx, start, words.hashes[slice_start:slice_end].tolist()

    def _chain(self, matches: Iterable[Match]) -> Iterator[Span]:
        """Build spans by adding each match to the best chain ending within ``max_gap`` in both text and template."""
        max_gap = self._chaining.max_gap
        active_chains = defaultdict(list)
        best_chains = {}
        for start, template_idx, offset, length in sorted(matches):
            chains = active_chains[template_idx] = [
                c for c in active_chains[template_idx] if start - c.end_word <= max_gap
            ]
            candidates = [(length, start)]
            for chain in chains:
                n_added = length - max(
                    chain.end_word - start, chain.template_end - offset, 0
                )
                # A match that mostly overlaps the chain starts a new occurrence of the template.
                if 2 * n_added > length and offset - chain.template_end <= max_gap:
                    candidates.append((chain.n_covered + n_added, chain.first_word))
            chain = _Chain(*max(candidates), start + length, offset + length)
            chains.append(chain)
            best_chains[template_idx, chain.first_word] = max(
                chain, best_chains.get((template_idx, chain.first_word), chain)
            )
        for (template_idx, first_word), chain in best_chains.items():
            coverage = chain.n_covered / self._sizes[template_idx]
            if coverage >= self._chaining.min_coverage:
                yield Span(
                    first_word,
                    chain.end_word,
                    template_idx,
                    self._labels[template_idx],
                    chain.n_covered,
                    coverage,
                )


def _suppress_overlapping_spans(spans: list[Span], max_phrase_words: int) -> list[Span]:
    """Drop non-phrase spans that a better span overlaps by more than half. Input must be sorted by position."""
    starts = [span.first_word for span in spans]
    max_width = max((span.end_word - span.first_word for span in spans), default=0)

    def should_keep(span: Span) -> bool:
        width = span.end_word - span.first_word
        if span.coverage == 1 and span.n_covered <= max_phrase_words:
            return True
        nearby_spans = spans[
            bisect_left(starts, span.first_word - max_width) : bisect_left(
                starts, span.end_word
            )
        ]
        return not any(
            (other.n_covered, other.coverage) > (span.n_covered, span.coverage)
            and 2
            * (
                min(span.end_word, other.end_word)
                - max(span.first_word, other.first_word)
            )
            > width
            for other in nearby_spans
        )

    return list(filter(should_keep, spans))
