"""Logistic regression on surface text features: character classes, word lengths and repetition.

No vocabulary is used, so it separates prose from junk in any space-delimited language.
"""

import math
import operator
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.words import ASCII_WHITESPACE, slice_batches_by_size, to_utf8_bytes
from starsift.operators.arrays import register_pickle_by_value, to_matrix

_SENTENCE_MARKS = ".,"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ASCII_WHITESPACE,
    "\n",
    _SENTENCE_MARKS,
    "".join(mark for mark in string.punctuation if mark not in _SENTENCE_MARKS),
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(b) in chars for b in range(256)] for chars in _CHARACTER_CLASSES]
)

_TEXT_BYTES_PER_SLICE = 4 << 20
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50


class Classifier(NamedTuple):
    """A fitted logistic model. ``base_rate`` is the fraction of good texts in its training set."""

    intercept: float
    coefficients: tuple[float, ...]
    base_rate: float

    def log_odds(self) -> Column:
        """Return the log odds that a text is good, or null if its ``features`` are null."""
        features = F.col("features")
        terms = (features[i] * weight for i, weight in enumerate(self.coefficients))
        return F.when(features.isNotNull(), sum(terms, F.lit(self.intercept)))


def with_features(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with ``features``, null for texts without words."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _TEXT_BYTES_PER_SLICE):
            features = pa.array(
                map(_extract_features, to_utf8_bytes(batch["text"])),
                pa.list_(pa.float32()),
            )
            yield batch.drop_columns("text").append_column("features", features)

    return texts.mapInArrow(
        featurize_batches, f"{texts.drop('text').schema.toDDL()}, features array<float>"
    )


def fit_classifier(examples: DataFrame, max_examples: int) -> Classifier:
    """Fit a classifier to a sample of at most ``max_examples`` ``(row_key, features, label)`` rows.

    Sampling is based on a hash of the key. With no examples, the model predicts 0.5 for every text.
    """
    fraction = max_examples / max(examples.count(), 1)
    sample_key = F.pmod(F.xxhash64("row_key"), F.lit(1 << 53)) / (1 << 53)
    sampled_examples = (
        examples.filter(sample_key < fraction)
        .orderBy(sample_key, "label")
        .limit(max_examples)
    )
    sample = sampled_examples.select("features", "label").toArrow()
    if not len(sample):
        return Classifier(0.0, (), 0.5)

    features = to_matrix(sample["features"].combine_chunks())
    labels = sample["label"].to_numpy()
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([np.ones(len(labels)), (features - mean) / std])
    intercept, *scaled_coefficients = _fit_logistic_regression(design_matrix, labels)
    coefficients = scaled_coefficients / std
    base_rate = float((labels.sum() + 1) / (len(labels) + 2))
    return Classifier(
        float(intercept - coefficients @ mean), (*coefficients.tolist(),), base_rate
    )


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit the weights with Newton's method. The ridge penalty keeps them finite on separable data."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (predicted - labels) + _RIDGE_PENALTY * weights
        hessian = (design_matrix.T * predicted * (1 - predicted)) @ design_matrix
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _extract_features(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    adjacent_repeats = sum(map(operator.eq, words, words[1:]))
    return [
        *np.sqrt(class_counts / len(text)).tolist(),
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(set(words)) / len(words)),
        adjacent_repeats / len(words),
        sum(map(bytes.isupper, words)) / len(words),
    ]


register_pickle_by_value(__name__)
