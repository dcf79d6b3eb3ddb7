"""Vectorized word tokenization and hashing for Arrow batches of text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.arrays import counts_to_offsets, expand_counts, flatten_bytes, mix64

# Word delimiters: space and the ASCII range from tab to carriage return.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

_NON_SPACE_TABLE = bytes(
    not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256)
)
_NON_ASCII_PUNCTUATION_TABLE = bytes(
    byte > 0x7F or chr(byte).isalnum() for byte in range(256)
)
# Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# Appended to every text so that words never span texts and 8-byte reads stay in bounds.
_PADDING = b" " * 8


def lookup_sorted_hashes(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``hashes`` found in ``sorted_hashes`` and of their first matches.

    A lookup table on the leading bits filters out most non-matches before the binary search.
    """
    shift = 64 - 20
    prefix_table = np.zeros(1 << 20, bool)
    prefix_table[(sorted_hashes >> shift).view(np.int64)] = True
    candidates = np.flatnonzero(prefix_table[(hashes >> shift).view(np.int64)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, hashes[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 bytes at ascending offsets into a zero-copy string array."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of text to keep per-word arrays small.

    Unused Arrow memory is released after each slice, as a reused worker would otherwise retain it.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts = np.unique(
            counts_to_offsets(lengths)[:-1] // size, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing. Null texts produce no words."""
        return cls._split(texts, _NON_SPACE_TABLE)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into case-folded alphanumeric words. Null texts produce no words."""
        texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        return cls._split(
            pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " "),
            _NON_ASCII_PUNCTUATION_TABLE,
        )

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        texts = texts.cast(pa.binary()).fill_null(b"")
        data, offsets = flatten_bytes(pc.binary_join_element_wise(texts, b"", _PADDING))
        is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        transitions = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = transitions[::2].copy()
        ends = transitions[1::2].copy()
        bounds = np.searchsorted(starts, offsets)
        return cls(
            data, starts, ends, bounds, offsets[:-1], offsets[1:] - len(_PADDING)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def followed_by(self, n: int) -> np.ndarray:
        """Return the indices of words followed by at least ``n`` more words in the same text."""
        ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(n, len(ends) + n) < ends)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the strings at the given ascending, non-overlapping byte ranges."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        return (
            split_at_offsets(self.data, offsets)
            .take(np.arange(0, 2 * len(starts), 2))
            .cast(pa.string())
        )

    def strings(self) -> pa.Array:
        return self.slices(self.starts, self.ends)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally limited to its first ``max_bytes``."""
        lengths = self.ends - self.starts
        if max_bytes:
            lengths = np.minimum(lengths, max_bytes)
        hashes = mix64(self._eight_bytes(self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = expand_counts((lengths[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = self._eight_bytes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return mix64(hashes)

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating it at the end of its text."""
        positions = np.arange(len(self.starts)) + (ngram_size - 1) * self.owners
        length = len(positions) + (ngram_size - 1) * len(self.counts)
        padded_hashes = np.zeros(length + ngram_size, np.uint64)
        padded_hashes[positions] = self.hashes()
        ngram_hashes = padded_hashes[:length].copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes += padded_hashes[offset : length + offset]
        return mix64(ngram_hashes[positions])

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return unaligned[starts] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
