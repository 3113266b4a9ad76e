"""A domain classifier: softmax regression on hashed byte trigrams, fitted on labelled documents."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tidemark.llm.batches import batched_udf
from tidemark.llm.corpus import text_bytes

MAX_EXAMPLES = 5_000
FEATURE_BITS = 10

_REGULARISATION = 1e-5
_GRADIENT_STEPS = 300


def features(data: bytes) -> np.ndarray:
    """Return the square roots of a text's hashed trigram frequencies as a unit-norm vector."""
    trigrams = np.ndarray(max(0, len(data) - 2), "<u4", data + bytes(1), strides=1) << 8
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS)
    counts = np.bincount(buckets, minlength=2**FEATURE_BITS)
    return np.sqrt(counts / max(len(buckets), 1), dtype=np.float32)


class DomainClassifier(NamedTuple):
    """Softmax classifier whose ``weights`` matrix has one column per entry in ``domains``."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, data: bytes) -> np.ndarray:
        """Return each domain's probability. Text with no trigrams gets a uniform distribution."""
        return _softmax(features(data) @ self.weights)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Fit a classifier on the documents that have a ``domain`` in ``labels``, joined on ``doc_id``.

    Up to ``max_examples`` are sampled by id hash, and only their features are collected. Labels
    with a null id or domain are ignored. With no examples, the classifier has no domains.
    """
    valid_labels = labels.select("doc_id", col("domain").cast("string")).dropna()
    sample_order = [xxhash64("doc_id"), "domain"]
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(*sample_order).limit(max_examples)
    features_udf = batched_udf(lambda data: features(data).tobytes(), "binary")
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "doc_id", "domain", features_udf(text_bytes()).alias("features")
    )
    rows = examples.orderBy(*sample_order).take(max_examples)
    domains, class_indices = np.unique(
        [row.domain for row in rows], return_inverse=True
    )
    inputs = np.frombuffer(b"".join(row.features for row in rows), np.float32)
    targets = np.eye(len(domains), dtype=np.float32)[class_indices]
    weights = _fit_softmax_regression(inputs.reshape(-1, 2**FEATURE_BITS), targets)
    return DomainClassifier(tuple(domains.tolist()), weights.astype(np.float64))


def _fit_softmax_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the weights with Nesterov accelerated gradient descent.

    A step size of 2 is always stable for unit-norm inputs.
    """
    weights = lookahead = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    for step in range(_GRADIENT_STEPS if len(inputs) else 0):
        errors = _softmax(inputs @ lookahead) - targets
        new_weights = lookahead - 2 * (
            (errors.T @ inputs).T / len(inputs) + _REGULARISATION * lookahead
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
