"""Tests for domain classification and for fitting sampling rates to a target mixture."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
    words_of,
)
from tidemark.llm import domains, mixing
from tidemark.llm.domains import DomainClassifier
from tidemark.llm.mixing import MixtureConfig

ALPHABETS = {"news": "abcdefg", "code": "efghijk", "spam": "klmnopq"}
DOMAINS = (["news"] * 7 + ["code"] * 2 + ["spam"]) * 40
ROWS = [
    (n, generate_text(Random(n), 20 + n % 90, ALPHABETS[name]))
    for n, name in enumerate(DOMAINS)
]
LABEL_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    labels = [*enumerate(DOMAINS[:200]), (None, "news"), (5, None), (10**6, "absent")]
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    return domains.fit_classifier(documents(spark, ROWS), labels_df, max_examples=150)


def test_classifies_unlabelled_and_mixed_domain_texts(classifier):
    assert classifier.domains == ("code", "news", "spam")
    predictions = [
        classifier.posteriors(text.encode()).argmax() for _, text in ROWS[200:]
    ]
    assert [classifier.domains[prediction] for prediction in predictions] == DOMAINS[
        200:
    ]
    code, _, spam = classifier.posteriors(f"{ROWS[258][1]} {ROWS[259][1]}".encode())
    assert min(code, spam) > 0.1


def test_sampling_plan_matches_target_token_shares(spark, classifier):
    rows = [
        *ROWS,
        *(row for row in make_edge_case_documents() if len(row[1] or "") < 9_999),
    ]
    mixture = MixtureConfig({"news": 2, "unknown": 7}, other_weight=1, size=0.8)
    plan = mixing.build_sampling_plan(
        documents(spark, rows), classifier, mixture
    ).collect()
    assert_same_rows(
        [row[:2] for row in plan], [(i, len(words_of(text))) for i, text in rows]
    )
    assert all(0 <= row.rate <= 4 * bool(row.n_tokens) for row in plan)
    assert all(abs(row.copies - row.rate) < 1 for row in plan)
    token_budget = 0.8 * sum(row.n_tokens for row in plan)
    for name, share in {"news": 0.5, "code": 0.25, "spam": 0.25}.items():
        token_shares = np.array(
            [row.n_tokens * row.posteriors[name] / token_budget for row in plan]
        )
        assert token_shares @ [row.rate for row in plan] == pytest.approx(
            share, abs=0.002
        )
        assert token_shares @ [row.copies for row in plan] == pytest.approx(
            share, abs=0.07
        )


def test_soft_domain_assignments_require_iterative_fitting(spark):
    posteriors = np.random.default_rng(0).dirichlet([1, 1, 1], 300)
    columns = {"n_tokens": [10] * 300, "posteriors": list(posteriors)}
    df = spark.createDataFrame(pa.table(columns))
    stub_classifier = DomainClassifier(("a", "b", "c"), None)
    mixture = MixtureConfig({"a": 6, "b": 3, "c": 1.5}, size=0.5)
    fitted = mixing.fit_sampling_rates(df.coalesce(1), stub_classifier, mixture)
    rates, _ = fitted.replay(pa.array(list(posteriors)))
    assert rates @ posteriors / 150 == pytest.approx(
        np.array([6, 3, 1.5]) / 10.5, abs=0.01
    )
    assert rates.min() == 0
    with pytest.warns(UserWarning, match="not settled"):
        mixing.fit_sampling_rates(
            df.coalesce(1), stub_classifier, mixture, max_iterations=1
        )


def test_mix_follows_sampling_plan_and_respects_max_rate(spark, classifier):
    docs = documents(spark, ROWS)
    mixture = MixtureConfig({"news": 1, "code": 9}, max_rate=2.0)
    plan = dict(
        collect_rows(
            mixing.build_sampling_plan(docs, classifier, mixture)["doc_id", "copies"]
        )
    )
    expected = [row for row in ROWS for _ in range(plan[row[0]])]
    assert_same_rows(
        mixing.mix(docs, classifier, mixture), with_extra_columns(expected)
    )
    sampled_counts = Counter(DOMAINS[doc_id] for doc_id, _ in expected)
    assert (
        sampled_counts["code"] == 2 * DOMAINS.count("code")
        and sampled_counts["spam"] == 0
    )


def test_mix_without_labels_keeps_all_non_blank_documents(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    empty_classifier = domains.fit_classifier(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    expected = with_extra_columns(row for row in rows if words_of(row[1]))
    assert_same_rows(
        mixing.mix(docs, empty_classifier, MixtureConfig({"news": 1})), expected
    )


@pytest.mark.parametrize(
    ("counts", "taken"),
    [
        ((60, 20, 20, 0), (60, 20, 20, 0)),
        ((60, 20, 5, 15), (15, 5, 5, 0)),
        ((60, 30, 0, 10), (60, 20, 0, 0)),
    ],
    ids=["balanced", "scarce", "absent"],
)
def test_pipeline_samples_largest_balanced_mixture(spark, counts, taken):
    one_hot = np.repeat(np.eye(4), counts, axis=0)
    posteriors = pa.array(list(0.9996 * one_hot + 0.0001))
    df = spark.createDataFrame(
        pa.table({"n_tokens": [10] * 100, "posteriors": posteriors})
    )
    stub_classifier = DomainClassifier(("en", "de", "es", "junk"), None)
    fitted = mixing.fit_sampling_rates(
        df.coalesce(1), stub_classifier, corpus_pipeline.MIXTURE
    )
    rates, _ = fitted.replay(posteriors)
    assert rates @ one_hot == pytest.approx(taken, abs=0.1)


def test_pipeline_mixture_without_labels_keeps_all_documents(spark):
    docs = documents(spark, ROWS)
    empty_classifier = domains.fit_classifier(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert_same_rows(
        mixing.mix(docs, empty_classifier, corpus_pipeline.MIXTURE),
        with_extra_columns(ROWS),
    )


def test_empty_input_returns_no_rows(spark, classifier):
    plan = mixing.build_sampling_plan(
        documents(spark, []), classifier, MixtureConfig({"news": 1})
    )
    assert collect_rows(plan) == []
