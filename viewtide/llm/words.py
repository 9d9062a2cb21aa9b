"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. A-Z are folded to lowercase.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from viewtide.llm.batches import (
    counts_to_offsets,
    positions_within_groups,
    to_utf8_buffer,
)

SPACE = ord(" ")


def build_case_fold_table(allowed_ascii: str) -> np.ndarray:
    """Build a byte lookup table that lowercases A-Z and maps disallowed ASCII to spaces."""
    lowered = bytes(range(256)).lower()
    return np.uint8(
        [
            byte if byte > 127 or chr(byte) in allowed_ascii else SPACE
            for byte in lowered
        ]
    )


_WORD_BYTES = build_case_fold_table(string.ascii_lowercase + string.digits)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text `i` spans word indices `bounds[i]:bounds[i + 1]`."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into words. A null text has no words."""
        # The padding separates the texts and lets the last word be read eight bytes at a time.
        buffer, text_offsets = to_utf8_buffer(texts, ending=b" " * 8)
        folded = _WORD_BYTES[buffer]
        boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(folded, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing position-dependent hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        positions = positions_within_groups(chunk_counts)
        offsets = np.repeat(self.starts, chunk_counts) + 8 * positions
        excess_bytes = np.maximum(offsets + 8 - np.repeat(self.ends, chunk_counts), 0)
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        chunks = uint64_view[offsets] << (8 * excess_bytes).astype(np.uint64)
        chunk_hashes = mix_hashes(mix_hashes(chunks) + positions.astype(np.uint64))
        return np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1])

    def passage(self, start: int, stop: int) -> bytes:
        """Return the words from `start` to `stop` (exclusive), joined by single spaces."""
        return b" ".join(
            self.folded[self.starts[start] : self.ends[stop - 1]].tobytes().split()
        )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += word_hashes[offset : offset + count]
    return mix_hashes(ngram_hashes)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that each input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
