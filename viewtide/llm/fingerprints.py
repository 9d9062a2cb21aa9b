"""Document fingerprints that ignore paragraph order and can be updated incrementally.

Each paragraph (a non-empty line) is hashed to a high-dimensional vector. A fingerprint is the
hex-encoded sum of those vectors modulo 2^32 (Bellare and Micciancio, "A new paradigm for
collision-free hashing", 1997). It therefore depends only on the multiset of paragraphs, and an edit
adds or subtracts vectors without reading the rest of the text.

Vector entries are signed and half the bit width of the sums, so sums keep their direction. The
cosine similarity of two fingerprints estimates that of the texts' paragraph counts, with a standard
error of at most 0.09. The hash guards against accidental collisions, not adversarial ones.

All functions treat null text as empty, which has an all-zero fingerprint. All rows are preserved,
including duplicates, and input columns with the same name as an output column are overwritten.
"""

from collections import Counter
from collections.abc import Sequence
from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.llm.batches import to_utf8_values, with_computed_columns

FINGERPRINT_DIMENSIONS = 128

_SUM_DTYPE = np.dtype(">i4")
_ENTRY_DTYPE = np.dtype("<i2")
_PARAGRAPH_BATCH_SIZE = 4096


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", compared_with: Sequence[str] = ()
) -> DataFrame:
    """Add a `fingerprint` column computed from the full text.

    For each additional text column `x` in `compared_with`, also add `x_fingerprint` and `near_x`,
    the similarity of the two fingerprints as in `with_similarity`.
    """
    output_schema = {"fingerprint": "string"}
    for name in compared_with:
        output_schema |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}

    def fingerprint_batch(
        texts: pa.Array, *other_texts: pa.Array
    ) -> list[pa.Array | np.ndarray]:
        vectors = _hash_texts(texts)
        results = [_to_hex(vectors)]
        for other_vectors in map(_hash_texts, other_texts):
            results += [
                _to_hex(other_vectors),
                _cosine_similarity(vectors, other_vectors),
            ]
        return results

    return with_computed_columns(
        docs, [text_col, *compared_with], output_schema, fingerprint_batch
    )


def apply_edits(
    docs: DataFrame,
    fingerprint_col: str = "fingerprint",
    inserted_col: str = "inserted",
    deleted_col: str = "deleted",
) -> DataFrame:
    """Update fingerprints from two text columns holding only the inserted and deleted paragraphs.

    The result equals the fingerprint of the edited text. A null fingerprint represents empty text.
    """

    def update_batch(
        fingerprints: pa.Array, inserted: pa.Array, deleted: pa.Array
    ) -> list[pa.Array]:
        return [
            _to_hex(
                _from_hex(fingerprints) + _hash_texts(inserted) - _hash_texts(deleted)
            )
        ]

    input_cols = [fingerprint_col, inserted_col, deleted_col]
    return with_computed_columns(
        docs, input_cols, {fingerprint_col: "string"}, update_batch
    )


def with_similarity(docs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Add `likeness`, the cosine similarity of two fingerprints: 1 if equal, near 0 if unrelated."""
    return with_computed_columns(
        docs,
        [first_col, second_col],
        {"likeness": "double"},
        lambda first, second: [_cosine_similarity(_from_hex(first), _from_hex(second))],
    )


def _hash_texts(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), FINGERPRINT_DIMENSIONS), np.int32)
    for total, text in zip(sums, to_utf8_values(texts), strict=True):
        paragraph_counts = iter(Counter(filter(None, text.splitlines())).items())
        while batch := dict(islice(paragraph_counts, _PARAGRAPH_BATCH_SIZE)):
            digests = b"".join(
                shake_128(paragraph).digest(
                    FINGERPRINT_DIMENSIONS * _ENTRY_DTYPE.itemsize
                )
                for paragraph in batch
            )
            vectors = np.frombuffer(digests, _ENTRY_DTYPE).reshape(
                -1, FINGERPRINT_DIMENSIONS
            )
            total += np.int32(list(batch.values())) @ vectors
    return sums


def _cosine_similarity(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    norm_products = np.linalg.norm(first, axis=1) * np.linalg.norm(second, axis=1)
    cosines = (first.astype(float) * second).sum(axis=1) / np.maximum(norm_products, 1)
    return np.where((first == second).all(axis=1), 1.0, cosines.clip(0, 1))


def _to_hex(sums: np.ndarray) -> pa.Array:
    return pa.array(
        (total.tobytes().hex() for total in sums.astype(_SUM_DTYPE)), pa.string()
    )


def _from_hex(fingerprints: pa.Array) -> np.ndarray:
    empty_fingerprint = "00" * FINGERPRINT_DIMENSIONS * _SUM_DTYPE.itemsize
    buffer = bytes.fromhex(
        "".join(
            fingerprint or empty_fingerprint for fingerprint in fingerprints.to_pylist()
        )
    )
    return (
        np.frombuffer(buffer, _SUM_DTYPE)
        .reshape(len(fingerprints), FINGERPRINT_DIMENSIONS)
        .astype(np.int32)
    )
