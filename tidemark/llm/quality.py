"""Filter documents with a short-circuiting cascade of quality rules.

A document is dropped as soon as one rule rejects it, so rule order affects the cost but never which
documents pass. Each rule is profiled on a sample, and the rules are then ordered greedily by how
many of the remaining documents they reject per second (Babu et al., "Adaptive Ordering of Pipelined
Stream Filters", 2004). The cascade is applied in a single pass with no shuffle.

Each row is evaluated independently on its full text, so duplicate rows and null ids are handled
like any other row. Null text has no words and is rejected. Empty input produces an empty result.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tidemark.llm.batches import batched_udf
from tidemark.llm.corpus import text_bytes, uniform_hash

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_SIZE = 1_000
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = string.whitespace.encode()
_UPPERCASE = string.ascii_uppercase.encode()
_LOWERCASE = string.ascii_lowercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics:
    """Lazily computed quality metrics over a document's UTF-8 bytes."""

    def __init__(self, data: bytes):
        self.data = data

    def count(self, charset: bytes) -> int:
        """Count the bytes of the text that are in ``charset``."""
        return len(self.data) - len(self.data.translate(None, charset))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points inside words."""
        return len(self.data) - self.count(_WHITESPACE + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return len({start + offset for start in starts for offset in range(3)})


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMetrics], bool]


RULES = (
    Rule("too_few_words", lambda t: t.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda t: 100 * t.n_repeat_words > MAX_REPEATED_PERCENT * t.n_words,
    ),
    Rule("repeated_lines", lambda t: t.n_dup_lines > 0.8 * len(t.lines)),
    Rule(
        "odd_word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words
    ),
    Rule("many_symbols", lambda t: t.n_symbols > 0.04 * t.word_chars),
    Rule("few_letters", lambda t: t.count(_NON_LETTERS) > 0.5 * t.word_chars),
    Rule("shouting", lambda t: t.count(_UPPERCASE) > t.count(_LOWERCASE)),
)


class RuleProfile(NamedTuple):
    """Sample statistics: runtime per rule, and document count per set of failed rules."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> RuleProfile:
    """Profile each rule independently on about ``sample_size`` documents, sampled by id hash."""

    def profile_document(data: bytes) -> tuple[list[str], list[float]]:
        failed_rules, seconds = [], []
        for rule in rules:
            start = time.perf_counter()
            if rule.rejects(TextMetrics(data)):
                failed_rules.append(rule.name)
            seconds.append(time.perf_counter() - start)
        return failed_rules, seconds

    sample = docs.filter(uniform_hash("doc_id") * docs.count() < sample_size)
    profile_udf = batched_udf(
        profile_document, "rejecting array<string>, seconds array<double>"
    )
    profiles = sample.select(profile_udf(text_bytes()).alias("trial")).select("trial.*")
    total_seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    groups = profiles.groupBy("rejecting").agg(F.count("*"), total_seconds).collect()
    return RuleProfile(
        {
            rule.name: sum(timings[i] for *_, timings in groups)
            for i, rule in enumerate(rules)
        },
        {frozenset(failed_rules): n_docs for failed_rules, n_docs, _ in groups},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by rejections per second among documents that pass the earlier rules.

    Rules that reject no additional documents come last, cheapest first. No rule is omitted.
    """
    ordered, pending, remaining = [], list(rules), profile.rejections

    def score_rule(rule: Rule) -> tuple[float, float]:
        seconds = max(profile.seconds[rule.name], 1e-9)
        return (
            sum(count for names, count in remaining.items() if rule.name in names)
            / seconds,
            -seconds,
        )

    while pending:
        best = max(pending, key=score_rule)
        pending.remove(best)
        ordered.append(best)
        remaining = {
            names: count for names, count in remaining.items() if best.name not in names
        }
    return ordered


def fit_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> list[Rule]:
    """Profile the rules on a sample of ``docs`` and order them to minimise evaluation cost."""
    return order_rules(rules, profile_rules(docs, rules, sample_size))


def first_failed_rule(metrics: TextMetrics, cascade: Sequence[Rule]) -> str | None:
    """Return the name of the first rule that rejects the text, without evaluating later rules."""
    return next((rule.name for rule in cascade if rule.rejects(metrics)), None)


def filter_by_quality(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the documents that pass every rule, preserving all columns."""
    passes_udf = batched_udf(
        lambda data: first_failed_rule(TextMetrics(data), cascade) is None, "boolean"
    )
    return docs.filter(passes_udf(text_bytes()))


def audit(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return each document's ``doc_id``, ``METRICS`` and ``rejected_by`` (null if it passes)."""

    def audit_document(data: bytes) -> tuple:
        metrics = TextMetrics(data)
        rejected_by = first_failed_rule(metrics, cascade)
        return *(getattr(metrics, name) for name in METRICS), rejected_by

    schema = ", ".join([*(f"{name} long" for name in METRICS), "rejected_by string"])
    audit_col = batched_udf(audit_document, schema)(text_bytes())
    return docs.select("doc_id", audit_col.alias("audit")).select("doc_id", "audit.*")
