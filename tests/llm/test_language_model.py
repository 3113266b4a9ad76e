"""Tests for the GRU forward and backward passes, and for document-level counts and scores."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tidemark.llm import gru, language_model
from tidemark.llm.gru import END, PADDING, Network
from tidemark.llm.language_model import TrainingConfig

NETWORK = Network(np.arange(20.0, 0, -1), units=3)
PARAMETERS = np.random.default_rng(0).normal(0, 0.7, NETWORK.size)
SMALL_SETTINGS = TrainingConfig(
    units=8, predicted_words=12, ending_buckets=4, common_words=30, phases=(0.3, 1.0)
)


def step_by_step(symbols) -> float:
    """Compute the reference log probability of one sequence using the standard GRU equations."""
    weights = NETWORK.view(PARAMETERS)
    state = np.zeros(3)
    log_prob = 0.0
    for prev_symbol, symbol in zip([END, *symbols], symbols):
        input_proj = (
            weights.input_gates @ weights.embedding[prev_symbol]
            + weights.gate_bias[:, 0]
        )
        state_proj = weights.state_gates @ state
        update, reset = 1 / (1 + np.exp(-input_proj[:6] - state_proj[:6])).reshape(2, 3)
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * state_proj[6:]
        )
        class_exp_logits = np.exp(weights.class_output @ [*state, 1])
        symbol_exp_logits = np.exp(weights.symbol_output @ [*state, 1])
        class_id = NETWORK.class_of[symbol]
        log_prob += np.log(class_exp_logits[class_id] / class_exp_logits.sum())
        log_prob += np.log(
            symbol_exp_logits[symbol]
            / symbol_exp_logits[NETWORK.class_of == class_id].sum()
        )
    return log_prob


def compute_unigram_scores(training_rows, rows):
    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            log10((c + 1) / smoothed_total) for c in token_counts
        )


def test_hidden_state_persists_across_windows_and_resets_between_sequences(monkeypatch):
    monkeypatch.setattr(gru, "_SCORING_WINDOW_SYMBOLS", 8)
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 20, length), END)
        for length in (0, 40, 3, 25, 9, 30, 1)
    ]
    lengths = np.array(list(map(len, sequences)))
    scores = NETWORK.log_likelihoods(PARAMETERS, np.concatenate(sequences), lengths)
    assert scores == pytest.approx(list(map(step_by_step, sequences)))


def test_gradient_matches_finite_differences():
    symbols = np.array([5, 19, END, 7, 7, END, 1, 12, 3, END])
    lengths = np.array([3, 3, 4])
    targets = np.append(symbols, [PADDING] * 2).reshape(2, -1).T.copy()
    gradient, _ = NETWORK.gradient(
        PARAMETERS, gru._shift_right(targets), targets, np.zeros((3, 2))
    )

    def loss(delta: np.ndarray) -> float:
        return -NETWORK.log_likelihoods(PARAMETERS + delta, symbols, lengths).sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(NETWORK.size)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_word_counts_are_exact_and_reloaded_model_scores_match(spark, tmp_path):
    rng = Random(2)
    rows = [
        *((n, generate_text(rng, 60, "abC") + " " + "w" * 99) for n in range(40)),
        *make_edge_case_documents(),
    ]
    model = language_model.train(documents(spark, rows[5:-3]), SMALL_SETTINGS)
    scores = collect_rows(language_model.score(documents(spark, rows), model))
    assert_same_rows(
        [row[:-1] for row in scores], compute_unigram_scores(rows[5:-3], rows)
    )
    assert all(-np.inf < row[-1] < 0 for row in scores)

    language_model.save(model, str(tmp_path))
    loaded_model = language_model.load(spark, str(tmp_path))
    assert_same_rows(language_model.score(documents(spark, rows), loaded_model), scores)


def test_learns_word_order_and_probabilities_sum_below_one(spark):
    rng = Random(3)
    cycle = "one two three four five six seven eight".split() * 9
    texts = [
        " ".join(cycle[rng.randrange(8) :][: rng.randint(20, 60)]) for _ in range(200)
    ]
    settings = SMALL_SETTINGS._replace(predicted_words=5)
    model = language_model.train(documents(spark, enumerate(texts)), settings)
    shuffled_text = " ".join(rng.sample(cycle, len(cycle)))
    short_texts = [
        "",
        *cycle[:8],
        *(f"{first} {second}" for first in cycle[:8] for second in cycle[:8]),
    ]
    eval_df = documents(
        spark, enumerate([" ".join(cycle), shuffled_text, *short_texts])
    )
    ordered, shuffled, *short_rows = (
        language_model.score(eval_df, model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.4 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )
    assert sum(10**row.score for row in short_rows) < 1


def test_untrained_network_matches_add_one_smoothed_unigram_scores(spark):
    rows = [(n, generate_text(Random(n), 50, "abc")) for n in range(20)]
    docs = documents(spark, [*rows, (99, "unknown words")])
    untrained_settings = SMALL_SETTINGS._replace(ending_buckets=1, phases=())
    model = language_model.train(documents(spark, rows), untrained_settings)
    for row in language_model.score(docs, model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_train_and_score_handle_empty_input(spark):
    empty_df = documents(spark, [])
    model = language_model.train(empty_df, SMALL_SETTINGS)
    [row] = collect_rows(language_model.score(documents(spark, [(1, "a b")]), model))
    assert row == (1, 3, 0, 0.0, pytest.approx(3 * log10(1 / 5)))
    assert collect_rows(language_model.score(empty_df, model)) == []
