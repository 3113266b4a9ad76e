"""Resample a corpus to target domain weights, where a document may belong to several domains.

A classifier gives each document a posterior over the domains, so sampling it at a given rate adds
``rate * tokens * posterior`` to each domain's expected token count. The sampling rates minimise

    sum over domains of (expected tokens - target)**2 / (the domain's tokens in the corpus)

subject to ``0 <= rate <= max_rate``, using accelerated projected gradient descent. The gradient for
a rate is the dot product of the document's posterior and a small residual vector, so the residual
history is the entire optimiser state. Tasks recompute their rates from it, and each iteration is a
single aggregation with no per-document state to persist or recover. Infeasible targets are
approximated as closely as the bounds allow.

Tokens are words. Null or blank text has no tokens and gets a rate of zero. Duplicate rows are each
counted and get the same sampling result, and null ids are treated like any other id. If no domain
has a positive weight, all documents get the same rate. Empty input produces empty output.
"""

import warnings
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    bool_or,
    col,
    floor,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    zeroifnull,
)

from tidemark.llm.batches import Batches, batched_udf
from tidemark.llm.corpus import checkpoint, with_document_key, text_bytes, uniform_hash
from tidemark.llm.domains import DomainClassifier

TOLERANCE = 2e-4
MAX_ITERATIONS = 200


class MixtureConfig(NamedTuple):
    """Target mixture settings. ``size`` is the ratio of output tokens to corpus tokens.

    Weights are normalised to sum to one over the classifier's domains.

    ``size=None`` selects the largest mixture in which no domain's target exceeds ``max_rate`` times
    its token count. In that mode, a domain that is not the top prediction for any document gets
    zero weight, since it would force an empty mixture. If there are no domains to balance, the size
    defaults to that of the corpus.
    """

    weights: Mapping[str, float]
    other_weight: float = 0.0
    size: float | None = 1.0
    max_rate: float = 4.0
    seed: int = 0


class RateFunction(NamedTuple):
    """Gradient descent history, used to recompute the sampling rate of any document."""

    start: float
    max_rate: float
    residuals: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replay all steps and return the rates and the lookahead point for the next gradient."""
        posterior_matrix = posteriors.flatten().to_numpy().reshape(len(posteriors), -1)
        rates = lookahead = np.full(len(posteriors), self.start)
        for step, residual in enumerate(self.residuals):
            new_rates = np.clip(
                lookahead - posterior_matrix @ residual, 0, self.max_rate
            )
            rates, lookahead = new_rates, new_rates + step / (step + 3) * (
                new_rates - rates
            )
        return rates, lookahead


def build_sampling_plan(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, domain ``posteriors``, ``rate`` and ``copies`` per document.

    ``copies`` is the rate after unbiased stochastic rounding, using a hash of the document.
    """
    classified_df = _classify_documents(docs, classifier)
    rate = _sampling_rate(
        struct("n_tokens", "posteriors"),
        fit_sampling_rates(classified_df, classifier, config),
    )
    domain_names = array(*map(lit, classifier.domains)).cast("array<string>")
    return classified_df.withColumn("rate", rate).select(
        "doc_id",
        "n_tokens",
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        _sample_copy_count(col("rate"), config.seed).alias("copies"),
    )


def mix(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Resample documents according to the sampling plan, preserving all columns.

    Once fitted, the plan depends only on the row itself, so it is applied without a shuffle.
    """
    rate_fn = fit_sampling_rates(
        _classify_documents(docs, classifier), classifier, config
    )
    rates_df = with_document_key(docs).withColumn(
        "rate", _sampling_rate(_classification_column(classifier), rate_fn)
    )
    return rates_df.select(
        inline(array_repeat("row", _sample_copy_count(col("rate"), config.seed)))
    )


def fit_sampling_rates(
    classified_df: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig,
    max_iterations: int = MAX_ITERATIONS,
) -> RateFunction:
    """Fit sampling rates by gradient descent.

    Stop when no domain's expected token count changes by more than ``TOLERANCE`` times the total
    target token count.
    """
    weights = np.array(
        [config.weights.get(d, config.other_weight) for d in classifier.domains]
    )
    size = config.size
    if size is None:
        size, weights = _max_mixture_size(classified_df, weights, config.max_rate)
    rate_fn = RateFunction(float(min(size, config.max_rate)), config.max_rate)
    if not weights.sum() * rate_fn.start > 0:
        return rate_fn
    totals, lookahead = _expected_token_counts(classified_df, rate_fn, len(weights))
    corpus_tokens = np.maximum(totals / rate_fn.start, 1e-9)
    targets = size * corpus_tokens.sum() * weights / weights.sum()
    for _ in range(max_iterations):
        rate_fn = rate_fn._replace(
            residuals=(*rate_fn.residuals, (lookahead - targets) / corpus_tokens)
        )
        prev_totals = np.array([totals, lookahead])
        totals, lookahead = _expected_token_counts(classified_df, rate_fn, len(weights))
        if np.abs(totals - prev_totals).max() <= TOLERANCE * targets.sum():
            return rate_fn
    warnings.warn(
        f"the rates had not settled after {max_iterations} iterations", stacklevel=2
    )
    return rate_fn


def _max_mixture_size(
    classified_df: DataFrame, weights: np.ndarray, max_rate: float
) -> tuple[float, np.ndarray]:
    """Return the size that exhausts the limiting domain, and weights with absent domains zeroed."""
    posterior = col("posterior")
    is_top_domain = (posterior == array_max("posteriors")) & (
        posterior > array_min("posteriors")
    )
    posteriors_df = classified_df.filter(col("n_tokens") > 0).select(
        "n_tokens", "posteriors", posexplode("posteriors").alias("domain", "posterior")
    )
    domain_stats_df = posteriors_df.groupBy("domain").agg(
        F.sum(col("n_tokens") * posterior), bool_or(is_top_domain)
    )
    token_counts, present_mask = np.zeros((2, len(weights)))
    for domain, total, is_present in domain_stats_df.collect():
        token_counts[domain], present_mask[domain] = total, is_present
    weights = weights * present_mask
    has_weight = weights > 0
    if not has_weight.any():
        return 1.0, weights
    max_tokens = (
        max_rate
        * weights.sum()
        * (token_counts[has_weight] / weights[has_weight]).min()
    )
    return max_tokens / token_counts.sum(), weights


def _classification_column(classifier: DomainClassifier) -> Column:
    classify_udf = batched_udf(
        lambda text: (len(text.split()), classifier.posteriors(text)),
        "n_tokens long, posteriors array<double>",
    )
    return classify_udf(text_bytes("row.text"))


def _classify_documents(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    classified_df = with_document_key(docs).withColumn(
        "found", _classification_column(classifier)
    )
    return checkpoint(classified_df.select("row.doc_id", "digest", "found.*"))


def _sampling_rate(classification: Column, rate_fn: RateFunction) -> Column:
    def compute_rates(classifications: pa.Array) -> pa.Array:
        n_tokens, posteriors = classifications.flatten()
        return pa.array(rate_fn.replay(posteriors)[0] * (n_tokens.to_numpy() > 0))

    return arrow_udf(compute_rates, "double")(classification)


def _sample_copy_count(rate: Column, seed: int) -> Column:
    return floor(rate + uniform_hash("digest", lit(seed))).cast("int")


def _expected_token_counts(
    classified_df: DataFrame, rate_fn: RateFunction, n_domains: int
) -> np.ndarray:
    """Return each domain's expected token count at the current rates and at the lookahead point."""

    def compute_partial_totals(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            expected_tokens = (
                np.array(rate_fn.replay(batch["posteriors"]))
                * batch["n_tokens"].to_numpy()
            )
            posterior_matrix = (
                batch["posteriors"].flatten().to_numpy().reshape(len(batch), n_domains)
            )
            yield pa.record_batch(
                {"totals": [(expected_tokens @ posterior_matrix).ravel()]}
            )

    partial_totals_df = classified_df.select("n_tokens", "posteriors").mapInArrow(
        compute_partial_totals, "totals array<double>"
    )
    sums = (zeroifnull(F.sum(col("totals")[i])) for i in range(2 * n_domains))
    return np.array(partial_totals_df.agg(*sums).first()).reshape(2, n_domains)
