"""TF-IDF weighted word shingles: document frequencies, weighted MinHash and Jaccard similarity."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from viewtide.llm.batches import (
    SLICE_ROWS,
    counts_to_offsets,
    map_batches,
    positions_within_groups,
    slice_batches,
)
from viewtide.llm.words import Words, hash_ngrams, mix_hashes

# Small enough that a slice's working arrays fit in the CPU cache.
SHINGLE_SLICE_BYTES = 192 * 1024
COUNTERS = 2**22

_COUNTERS_PER_BLOCK = 2**14
_REDUCERS_PER_BLOCK = 16
_HASH_BITS = 64 - (SLICE_ROWS - 1).bit_length()

# Scales the product of two 32-bit integers so that its maximum is just below 1.
_UNIT_INTERVAL_SCALE = np.float32(2.0**-62 * (1 - 2.0**-20))
# A text's minimum `a` is exponentially distributed with mean 1 / weight. About one in 1,100
# exceeds this pruning threshold, given in multiples of the mean.
_BAR_IN_MEANS = 7.0
_ROUNDING_MARGIN = 1e-3


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a slice, with their weights.

    Keys are sorted, with the text index in the high bits and the shingle hash in the low bits.
    """

    keys: np.ndarray
    weights: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Shingles":
        """Count case-insensitive n-grams of `length` words.

        A shorter text with at least one word yields a single shingle.
        """
        words = Words.of(pc.utf8_lower(texts))
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], length - 1), 0)
        counts = np.maximum(words.counts - length + 1, words.counts > 0)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        starts = (
            words.bounds[text_indices]
            + (length - 1) * text_indices
            + positions_within_groups(counts)
        )
        hashes = hash_ngrams(padded, length)[starts] >> (64 - _HASH_BITS)
        keys = text_indices.astype(np.uint64) << _HASH_BITS | hashes
        return cls(*np.unique(keys, return_counts=True), len(texts))

    @property
    def owners(self) -> np.ndarray:
        """The index of the text each shingle belongs to."""
        return (self.keys >> _HASH_BITS).view(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        """Each shingle's hash, which is the same in every text."""
        return self.keys & (2**_HASH_BITS - 1)

    @property
    def counters(self) -> np.ndarray:
        """Each shingle's index into the result of `compute_document_frequencies`."""
        return (self.keys & (COUNTERS - 1)).view(np.int64)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle values for each text."""
        return np.bincount(self.owners, values, self.text_count).astype(float)


@dataclass(frozen=True)
class TfIdf:
    """Weights shingles by term frequency * (1 + log(text count / document frequency))."""

    length: int
    idf: Broadcast

    @classmethod
    def learn(cls, texts: DataFrame, length: int, log_base: float) -> "TfIdf":
        """Fit on the `text` column and broadcast one IDF value per counter (16 MB in total)."""
        text_count = max(texts.count(), 1)
        idf = compute_document_frequencies(texts, length)
        for block in idf.reshape(-1, _COUNTERS_PER_BLOCK):
            block[:] = 1 + np.log(text_count / block.clip(1, text_count)) / np.log(
                log_base
            )
        return cls(length, texts.sparkSession.sparkContext.broadcast(idf))

    def weigh(self, texts: pa.Array) -> Shingles:
        """Return the TF-IDF weighted shingles for a slice of texts."""
        shingles = Shingles.of(texts, self.length)
        weights = shingles.weights * self.idf.value[shingles.counters]
        return Shingles(shingles.keys, weights, len(texts))


def compute_document_frequencies(texts: DataFrame, length: int) -> np.ndarray:
    """Count the `text` values containing each shingle, using a fixed number of hashed counters.

    As with MLlib's `HashingTF`, shingles may collide. Collisions inflate a count by the same
    fraction of texts at any corpus size: one in 8,000 for texts averaging 500 words. Per-task
    counts are aggregated in two stages so that no single task receives all of them.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch_slice in slice_batches(batches, ["text"], SHINGLE_SLICE_BYTES):
            np.add.at(
                counts, Shingles.of(batch_slice["text"], length).counters, np.uint32(1)
            )
        return _encode_counter_blocks(counts)

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for start, counts in _decode_counter_blocks(batches):
            sums[start] = sums.get(start, 0) + counts
        return (_encode_counter_block(start, counts) for start, counts in sums.items())

    schema = "start bigint, counts binary"
    partial_counts = map_batches(texts.select("text"), count_shingles, schema)
    partial_counts = partial_counts.repartition(
        "start", crc32("counts") % _REDUCERS_PER_BLOCK
    )
    totals = map_batches(
        map_batches(partial_counts, sum_counts, schema).repartition("start"),
        sum_counts,
        schema,
    )
    frequencies = np.zeros(COUNTERS, np.float32)
    for start, counts in _decode_counter_blocks(totals.toArrow().to_batches()):
        frequencies[start : start + _COUNTERS_PER_BLOCK] = counts
    return frequencies


def compute_weighted_minhash(shingles: Shingles, num_samples: int) -> np.ndarray:
    """Return a signature matrix with `num_samples` rows and one column per text with shingles.

    Two texts match in a row with probability equal to their weighted Jaccard similarity. Notation
    follows Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (2010).
    """
    # Each sample needs five random numbers per shingle: its five seeds times the sample's factors.
    constants = mix_hashes(np.arange(1, 5 * num_samples + 6, dtype=np.uint64)).reshape(
        -1, 5, 1
    )
    sampler = _WeightedMinHashSampler(
        shingles, mix_hashes(shingles.hashes + constants[0]).astype(np.int32) | 1
    )
    return np.stack(
        [sampler.draw(factors) for factors in constants[1:].astype(np.int32) | 1]
    )


def weighted_jaccard(left: Shingles, right: Shingles) -> np.ndarray:
    """Return the row-wise similarity of two slices: sum(min weights) / sum(max weights)."""
    _, left_indices, right_indices = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    min_weights = np.zeros(len(left.keys))
    min_weights[left_indices] = np.minimum(
        left.weights[left_indices], right.weights[right_indices]
    )
    intersection = left.total(min_weights)
    union = left.total(left.weights) + right.total(right.weights) - intersection
    return np.divide(
        intersection, union, out=np.zeros_like(intersection), where=union > 0
    )


class _WeightedMinHashSampler:
    """Finds each text's shingle with the minimum `a`, pruning candidates to skip most logarithms.

    `a` has the lower bound exp(-r) * (1 - exp(-c)) / weight, where both exponentials are simple
    products of random numbers. Only shingles whose bound is below their text's threshold are
    candidates. If the best candidate is not itself below the threshold, all of that text's shingles
    are evaluated, so pruning never changes a sample.
    """

    def __init__(self, shingles: Shingles, seeds: np.ndarray) -> None:
        self.seeds, self.hashes = seeds, shingles.hashes
        self.log_weights = np.log(shingles.weights, dtype=np.float32)
        is_first = np.diff(shingles.owners, prepend=-1) != 0
        self.firsts = np.flatnonzero(is_first)
        self.texts = is_first.cumsum() - 1
        thresholds = _BAR_IN_MEANS / np.add.reduceat(shingles.weights, self.firsts)
        self.log_bars = np.log(thresholds) - _ROUNDING_MARGIN
        self.limits = (thresholds[self.texts] * shingles.weights).astype(np.float32)
        # Ensure that every text has at least one candidate.
        self.limits[self.firsts] = np.inf

    def draw(self, factors: np.ndarray) -> np.ndarray:
        """Return one sample per text."""
        uniform = (self.seeds[:4] * factors[:4]).astype(np.float32)
        exp_terms = uniform[:2]
        exp_terms *= uniform[2:]
        np.abs(exp_terms, out=exp_terms)
        exp_terms *= _UNIT_INTERVAL_SCALE
        is_candidate = exp_terms[0] * (1 - exp_terms[1]) < self.limits
        samples, log_a = self._best(np.flatnonzero(is_candidate), exp_terms, factors[4])
        if (above_threshold := log_a > self.log_bars).any():
            is_candidate |= above_threshold[self.texts]
            samples, _ = self._best(np.flatnonzero(is_candidate), exp_terms, factors[4])
        return samples

    def _best(
        self, candidates: np.ndarray, exp_terms: np.ndarray, beta_factor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sample from the candidate shingles, and the logarithm of its `a`."""
        r, c = -np.log(exp_terms.take(candidates, axis=1))
        uniform = (self.seeds[4].take(candidates) * beta_factor).astype(np.float32)
        beta = uniform * np.float32(2.0**-32) + np.float32(0.5)
        t = np.floor(self.log_weights.take(candidates) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        text_offsets = candidates.searchsorted(self.firsts)
        min_log_a = np.minimum.reduceat(log_a, text_offsets)
        min_indices = np.flatnonzero(
            log_a == min_log_a.take(self.texts.take(candidates))
        )
        selected = min_indices[min_indices.searchsorted(text_offsets)]
        levels = t[selected].astype(np.int64).view(np.uint64)
        return self.hashes[candidates[selected]] + (levels << _HASH_BITS), min_log_a


def _encode_counter_blocks(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, COUNTERS, _COUNTERS_PER_BLOCK):
        block = counts[start : start + _COUNTERS_PER_BLOCK]
        if block.any():
            yield _encode_counter_block(start, block)


def _encode_counter_block(start: int, counts: np.ndarray) -> pa.RecordBatch:
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    return pa.record_batch({"start": [start], "counts": [downcast_counts.tobytes()]})


def _decode_counter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, packed in zip(
            batch["start"].to_pylist(), batch["counts"], strict=True
        ):
            buffer = packed.as_buffer()
            itemsize = len(buffer) // _COUNTERS_PER_BLOCK
            yield start, np.frombuffer(buffer, f"u{itemsize}").astype(np.int64)
