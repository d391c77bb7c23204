"""Tokenization into 64-bit word hashes, directly from Arrow buffers without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.functions.hashing import GOLDEN_GAMMA, mix64
from tillwise.llm.arrays import counts_to_offsets, chunk_by_size, expand_ranges

# Bytes of text a task processes at once (a longer text is processed whole). Memory use is about 30x the chunk size.
CHUNK_BYTES = 1 << 19

_BLANK, _LETTER, _SIGN = 0, 1, 2
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened token hashes for a batch of texts; text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The text index of each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up the text indices for a small set of token positions."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def grams(self, offsets: Sequence[int]) -> np.ndarray:
        """Hash the n-gram formed by the tokens at ``offsets`` from each token. N-grams may cross text boundaries."""
        padded = np.concatenate([self.hashes, np.zeros(max(offsets), np.uint64)])
        combined = np.zeros(len(self.hashes), np.uint64)
        for offset in offsets:
            combined *= GOLDEN_GAMMA
            combined += padded[offset : offset + len(combined)]
        return mix64(combined)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, so memory use doesn't depend on the session's batch size."""
    for batch in batches:
        for chunk in chunk_by_size(
            np.diff(_utf8_buffers(batch["text"])[1]) + 256, CHUNK_BYTES
        ):
            yield batch[chunk]


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercased runs of letters, digits and combining marks."""
    content, offsets = _utf8_buffers(pc.utf8_lower(texts))
    char_classes = _classify_bytes(content)
    return _hash_tokens(content, offsets, char_classes == _LETTER)


def words_and_signs(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into case-sensitive runs of letters, digits and combining marks, and runs of other visible characters."""
    content, offsets = _utf8_buffers(texts)
    return _hash_tokens(content, offsets, _classify_bytes(content))


def ascii_folded_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII letters, digits and any non-ASCII characters, lowercasing only A to Z."""
    content, offsets = _utf8_buffers(pc.ascii_lower(texts))
    return _hash_tokens(content, offsets, _CHAR_CLASS_BY_BYTE.take(content) == _LETTER)


def _classify_char(character: str) -> int:
    if character.isspace():
        return _BLANK
    return _LETTER if unicodedata.category(character)[0] in "LNM" else _SIGN


_CHAR_CLASS_BY_BYTE = np.array(
    [_classify_char(chr(code)) for code in range(128)] + [_LETTER] * 128, np.uint8
)


def _utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text boundary offsets, treating nulls as empty strings."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, content = filled.buffers()
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _classify_bytes(content: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. The input must be valid UTF-8."""
    char_classes = _CHAR_CLASS_BY_BYTE.take(content)
    lead_idx = np.flatnonzero(content >= 0xC0)
    widths = 2 + (content[lead_idx] >= 0xE0) + (content[lead_idx] >= 0xF0)
    encodings, inverse = np.unique(
        _uint64_windows(content)[lead_idx] & _LOW_BYTE_MASKS[widths],
        return_inverse=True,
    )
    characters = (
        encoding.to_bytes(4, "little").rstrip(b"\0").decode()
        for encoding in encodings.tolist()
    )
    multibyte_classes = np.fromiter(map(_classify_char, characters), np.uint8)[inverse]
    is_non_letter = multibyte_classes != _LETTER
    char_idx, byte_idx = expand_ranges(lead_idx[is_non_letter], widths[is_non_letter])
    char_classes[byte_idx] = multibyte_classes[is_non_letter][char_idx]
    return char_classes


def _uint64_windows(content: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each byte offset as a little-endian uint64."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


def _hash_tokens(
    content: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> TokenizedTexts:
    """Hash each run of bytes that share a nonzero character class. Runs never cross text boundaries."""
    is_boundary = np.ones(len(content) + 1, bool)
    np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(char_classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]

    windows = _uint64_windows(content)
    lengths = ends - starts
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + GOLDEN_GAMMA * lengths.view(np.uint64)
    )
    long = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long] - 1) // 8
    token_idx, step = expand_ranges(np.ones(len(long), np.int64), n_extra)
    block_starts = starts[long][token_idx] + 8 * step
    blocks = (
        windows[block_starts]
        & _LOW_BYTE_MASKS[np.minimum(ends[long][token_idx] - block_starts, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix64(blocks - GOLDEN_GAMMA * step.view(np.uint64)),
        counts_to_offsets(n_extra)[:-1],
    )
    return TokenizedTexts(hashes, np.searchsorted(starts, offsets))
