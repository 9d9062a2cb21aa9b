"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good texts and one on bad texts. A text compresses better
with the dictionary of the class it resembles. The difference in compressed size, normalized by the
text's uncompressed size, is mapped to a probability by a logistic curve fitted on a held-out
calibration set (Platt, "Probabilistic outputs for support vector machines", 1999).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from viewtide.llm.batches import to_utf8_values, with_computed_columns
from viewtide.llm.sampling import gather_passages, sample_per_label
from viewtide.sources.storage import written

BAD, GOOD = 0, 1

# Compress in independent blocks. Otherwise a long text would mostly match its own earlier content
# instead of the dictionary.
BLOCK_BYTES = 1024

_COMPRESSION_LEVEL = 6
_RIDGE_PENALTY = 1e-3
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the coefficients that map the good one's advantage to log-odds."""

    bad_dictionary: bytes
    good_dictionary: bytes
    slope: float = 0.0
    intercept: float = 0.0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_docs: int = 2000,
    sample_bytes: int = 4 * 1024 * 1024,
    dictionary_bytes: int = 512 * 1024,
) -> QualityModel:
    """Fit a model on up to `sample_docs` documents of each label, 0 (bad) and 1 (good).

    Half of the distinct texts are used for calibration. The other half supplies up to
    `sample_bytes` per label to train the dictionaries. Other labels, null ids and documents without
    text are excluded. If there are too few texts to calibrate on both labels, every score falls
    back to the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    labelled_ids = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labelled_ids = labelled_ids.where(col("label").isin(BAD, GOOD)).dropna()
    counts_by_label = dict(labelled_ids.groupBy("label").count().collect())
    class_counts = np.array([counts_by_label.get(BAD, 0), counts_by_label.get(GOOD, 0)])

    # Sample the ids first (at most 2 * `sample_docs`) and broadcast them to avoid shuffling text.
    sampled_ids = broadcast(sample_per_label(labelled_ids, "id", sample_docs))
    texts = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    labelled_texts = written(
        texts.where(col("text") != "").join(sampled_ids, "id").select("label", "text")
    )
    sample = sample_per_label(labelled_texts, "text", sample_docs)
    is_calibration = col("place") % 2 == 0

    def train_dictionaries(passage_lists: pa.Array) -> list[pa.Array]:
        trained = (
            _train_dictionary(to_utf8_values(group.values), dictionary_bytes)
            for group in passage_lists
        )
        return [pa.array(trained, pa.binary())]

    passages = gather_passages(sample.where(~is_calibration), BLOCK_BYTES, sample_bytes)
    dictionaries_df = with_computed_columns(
        passages,
        ["passages"],
        {"content": "binary"},
        train_dictionaries,
        keep_inputs=False,
    )
    dictionaries = {row.label: bytes(row.content) for row in dictionaries_df.collect()}
    model = QualityModel(dictionaries.get(BAD, b""), dictionaries.get(GOOD, b""))

    calibration_rows = (
        score_quality(sample.where(is_calibration), model)
        .select("label", "advantage")
        .collect()
    )
    if {row.label for row in calibration_rows} != {BAD, GOOD}:
        return replace(model, intercept=float(np.diff(np.log(class_counts + 1))[0]))
    labels, advantages = map(np.array, zip(*sorted(calibration_rows), strict=True))
    slope, intercept = _calibrate(advantages, labels, class_counts / class_counts.sum())
    return replace(model, slope=slope, intercept=intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add the good dictionary's compression `advantage` on the full text, and a 0 to 1 `score`.

    Null and empty texts get an advantage of zero and the corresponding score. All rows are kept,
    including duplicates. Existing `advantage` and `score` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded_texts = to_utf8_values(texts)
        local_model = broadcast_model.value
        bad_sizes = _compute_compressed_sizes(encoded_texts, local_model.bad_dictionary)
        good_sizes = _compute_compressed_sizes(
            encoded_texts, local_model.good_dictionary
        )
        advantage = (bad_sizes - good_sizes) / np.maximum(
            list(map(len, encoded_texts)), 1
        )
        return advantage, _logistic(
            local_model.slope * advantage + local_model.intercept
        )

    return with_computed_columns(
        docs, [text_col], {"advantage": "double", "score": "double"}, score_texts
    )


def _train_dictionary(passages: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, falling back to the raw passages if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            max_bytes, passages, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[:max_bytes]


def _compute_compressed_sizes(
    encoded_texts: Sequence[bytes], dictionary: bytes
) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    ).compress

    def get_compressed_size(content: bytes) -> int:
        starts = range(0, len(content), BLOCK_BYTES)
        return sum(
            len(compress(content[start : start + BLOCK_BYTES])) for start in starts
        )

    return np.fromiter(map(get_compressed_size, encoded_texts), np.int64)


def _calibrate(
    values: np.ndarray, labels: np.ndarray, priors: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method, reweighting each class to its prior."""
    sample_counts = np.bincount(labels)
    weights = (priors * len(labels) / sample_counts)[labels]
    targets = np.array(
        [1 / (sample_counts[BAD] + 2), 1 - 1 / (sample_counts[GOOD] + 2)]
    )[labels]
    scale = values.std() or 1.0
    features = np.column_stack([values / scale, np.ones(len(values))])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE_PENALTY * coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (weights * (probs - targets)) + _RIDGE_PENALTY * coefs
        hessian = (features.T * weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(2), gradient)
        if gradient @ step < 1e-9:
            return float(coefs[0] / scale), float(coefs[1])
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    raise ArithmeticError("The calibration of quality scores did not converge")


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
