"""Tests for the quality filter cascade: text metrics, rejection rules and rule ordering."""

import re
from random import Random

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
    words_of,
)
from tidemark.llm import quality
from tidemark.llm.quality import Rule, RuleProfile, TextMetrics


def compute_reference_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    covered = {
        s + i
        for starts in trigram_starts.values()
        if starts[1:]
        for s in starts
        for i in range(3)
    }
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), n_symbols, n_duplicate_lines, len(covered)


def test_metrics_match_reference(spark):
    texts = [
        "a a a a",
        "a b c d a b c",
        "x\nx\n \n \nx\r\nx",
        "<é> | #1 costs $5 & 3%*",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    metrics_df = quality.audit(documents(spark, rows), quality.RULES).drop(
        "rejected_by"
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows],
    )


def test_rules_reject_low_quality_text_and_accept_clean_text():
    # The low-quality samples are synthetic, mostly built by corrupting one clean text.
    clean = generate_text(Random(0), 200)
    low_quality_texts = {
        "too_few_words": " ".join(clean.split()[:49]),
        "repeated_phrases": f"{clean} {clean}",
        "repeated_lines": clean + "\nmenu" * 20,
        "odd_word_length": " ".join(word * 9 for word in clean.split()),
        "many_symbols": clean.replace(" ", " | "),
        "few_letters": " ".join(map(str, range(100, 300))),
        "shouting": clean.upper(),
    }
    for rule in quality.RULES:
        assert rule.rejects(
            TextMetrics(low_quality_texts[rule.name].encode())
        ), rule.name
    for text in (
        clean,
        " ".join(clean.split()[:50]),
        generate_text(Random(0), 200, "абвгдежз"),
    ):
        assert (
            quality.first_failed_rule(TextMetrics(text.encode()), quality.RULES) is None
        )


def test_orders_rules_by_marginal_rejections_per_second():
    rules = [Rule(name, bool) for name in ("dear", "echo", "idle", "other", "sharp")]
    seconds = {"dear": 100, "echo": 1.5, "idle": 0.1, "other": 2, "sharp": 1}
    rejections = {frozenset({"sharp", "echo", "dear"}): 50}
    rejections |= {frozenset({"other"}): 4, frozenset({"dear"}): 9}
    ordered = quality.order_rules(rules, RuleProfile(seconds, rejections))
    assert [rule.name for rule in ordered] == ["sharp", "other", "dear", "idle", "echo"]


def test_profiling_estimates_cost_and_selectivity_from_sample(spark):
    slow = Rule("slow", lambda metrics: sum(range(300_000)) > 0 and metrics.n_words < 3)
    rules = [
        Rule("idle", lambda metrics: False),
        slow,
        Rule("fast", lambda metrics: metrics.n_words < 2),
    ]
    docs = documents(spark, [(n, "w " * (n % 4)) for n in range(400)])
    profile = quality.profile_rules(docs, rules, sample_size=60)
    assert 30 < sum(profile.rejections.values()) < 90
    assert [rule.name for rule in quality.order_rules(rules, profile)] == [
        "fast",
        "slow",
        "idle",
    ]


def test_cascade_short_circuits_on_first_rejection():
    cascade = [
        Rule("first", lambda metrics: True),
        Rule("fails", lambda metrics: 1 / 0),
    ]
    assert quality.first_failed_rule(TextMetrics(b""), cascade) == "first"


def test_filter_result_is_independent_of_rule_order(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    expected = with_extra_columns(row for row in rows if len(words_of(row[1])) >= 50)
    for cascade in (quality.fit_cascade(docs), quality.RULES[::-1]):
        assert_same_rows(quality.filter_by_quality(docs, cascade), expected)


def test_empty_input_keeps_all_rules_and_returns_no_rows(spark):
    docs = documents(spark, [])
    cascade = quality.fit_cascade(docs)
    assert (
        set(cascade) == set(quality.RULES)
        and collect_rows(quality.audit(docs, cascade)) == []
    )
