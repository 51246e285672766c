"""A small logistic regression text classifier over shape features and discriminative word stems."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, count_if

from hirelake.llm import arrays
from hirelake.llm.markers import (
    LETTERS,
    MAX_MARKER_FEATURES,
    Markers,
    learn_markers,
    marker_surprisals,
)

RIDGE = 0.1

_PROSE_MARKS = ".,'"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_MARKS,
    "".join(char for char in string.punctuation if char not in _PROSE_MARKS),
    " ",
    "\n",
)
_CLASS_TABLE = np.array(
    [arrays.byte_class(chars.encode()) for chars in _CHARACTER_CLASSES], float
)
_SHAPE_FEATURES = len(_CHARACTER_CLASSES) + 5
# Shape features are in [0, 1]. Scaling them up avoids most of the ridge penalty on their weights.
_SHAPE_SCALE = 10.0
# Surprisal, in nats, that corresponds to one unit of a marker feature.
_TYPICAL_SURPRISAL = 5.0
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class TextClassifier:
    """Logistic model with weights for shape features, top markers, marker total and intercept."""

    markers: Markers
    weights: np.ndarray


def fit_classifier(examples: DataFrame, target: str) -> TextClassifier:
    """Fit a classifier that predicts the Boolean column `target` from `text`.

    Features are collected to the driver, so the caller must limit the number of examples. Rows
    with a null target are dropped. If either class is missing, the classifier predicts a constant
    low probability.
    """
    labeled = examples.filter(col(target).isNotNull()).select(
        "text", col(target).alias("label")
    )
    n_examples, n_positives = labeled.agg(count("*"), count_if("label")).first()
    if n_positives in (0, n_examples):
        return TextClassifier(Markers(), np.append(np.zeros(_SHAPE_FEATURES + 1), -5.0))
    markers = learn_markers(labeled, n_examples, n_positives)

    @arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        parts = [
            _extract_features(texts[rows], [markers])[0]
            for rows in arrays.chunks(texts)
        ]
        return pa.array(
            list(np.concatenate(parts, dtype=np.float32)), pa.list_(pa.float32())
        )

    matrix, labels = _collect_examples(
        labeled.select(featurize("text").alias("features"), "label")
    )
    pa.default_memory_pool().release_unused()
    return TextClassifier(markers, _fit_logistic_regression(matrix, labels))


def log_odds(text_col: str, classifiers: Sequence[TextClassifier]) -> Column:
    """Compute an array of each classifier's log-odds in one pass. Null text is treated as empty."""
    vocabularies = [classifier.markers for classifier in classifiers]
    weights = [classifier.weights for classifier in classifiers]

    @arrow_udf("array<double>")
    def classify(texts: pa.Array) -> pa.Array:
        scores = []
        for rows in arrays.chunks(texts):
            scores += zip(
                *map(np.dot, _extract_features(texts[rows], vocabularies), weights)
            )
        return pa.array(scores, pa.list_(pa.float64()))

    return classify(text_col)


def _collect_examples(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = examples.toArrow()
    values = np.concatenate(
        [chunk.flatten() for chunk in table["features"].chunks], dtype=float
    )
    return values.reshape(len(table), -1), table["label"].to_numpy()


def _extract_features(
    texts: pa.Array, vocabularies: Sequence[Markers]
) -> list[np.ndarray]:
    """Build one feature matrix per marker vocabulary, with one row per text."""
    compressor = zstandard.ZstdCompressor(level=1)
    data, bounds = arrays.flatten(texts)
    words = arrays.split_words(texts, LETTERS)
    lengths = np.diff(arrays.flatten(words.values)[1])
    shape_features = np.zeros((len(texts), _SHAPE_FEATURES))
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        text_bytes = data[bounds[row] : bounds[row + 1]]
        shape_features[row] = _shape_features(
            text_bytes, words.hashes[start:end], lengths[start:end], compressor
        )
    return [
        np.column_stack(
            [
                _SHAPE_SCALE * shape_features,
                _append_total(surprisals),
                np.ones(len(texts)),
            ]
        )
        for surprisals in marker_surprisals(words, vocabularies)
    ]


def _append_total(surprisals: np.ndarray) -> np.ndarray:
    """Return the top marker features plus a total, so rare markers can share a single weight."""
    scaled = surprisals / _TYPICAL_SURPRISAL
    return np.column_stack(
        [scaled[:, :MAX_MARKER_FEATURES], 3 * np.log1p(scaled.sum(axis=1))]
    )


def _shape_features(
    data: np.ndarray,
    words: np.ndarray,
    lengths: np.ndarray,
    compressor: zstandard.ZstdCompressor,
) -> list[float]:
    """Compute character and word statistics, smoothed to avoid extreme ratios on short texts."""
    n_bytes, n_words = len(data) + 10, len(words) + 2
    return [
        *(_CLASS_TABLE @ np.bincount(data, minlength=256) / n_bytes),
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        np.count_nonzero(lengths <= 3) / n_words,
        np.count_nonzero(lengths >= 20) / n_words,
        min(len(compressor.compress(data)) / n_bytes, 1),
        np.log(n_words) / 20,
    ]


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) + RIDGE * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-9:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
