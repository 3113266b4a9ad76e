"""Tests for string merge sort and substring deduplication against brute-force references."""

import os
import re
from collections import Counter
from itertools import compress, groupby, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
)
from tidemark.llm import string_sorting, substrings
from tidemark.llm.anchors import Anchoring
from tidemark.llm.string_sorting import decode_run, encode_run, merge_runs
from tidemark.llm.substrings import MemoryBudget


def brute_force_substring_dedup(rows, window: int):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        keep_mask = [True] * len(data)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                keep_mask[start : start + window] = [False] * window
        runs = [
            list(run)
            for keep, run in groupby(range(len(data)), keep_mask.__getitem__)
            if not keep
        ]
        removed = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), removed, bytes(compress(data, keep_mask))


def brute_force_passage_dedup(rows, window: int):
    word_matches = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for _, text in rows
    ]
    tokenized = [tuple(word[0] for word in words) for words in word_matches]
    counts = Counter(
        t[i : i + window] for t in tokenized for i in range(len(t) - window + 1)
    )
    for (doc_id, _), words, tokens in zip(rows, word_matches, tokenized):
        covered = [False] * len(words)
        for start in range(len(words) - window + 1):
            if counts[tokens[start : start + window]] > 1:
                covered[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(words)), covered.__getitem__)
            if is_repeated
        ]
        yield doc_id, [
            {"start": words[r[0]].start(), "end": words[r[-1]].end()} for r in runs
        ]


def encode_runs(runs) -> list[bytes]:
    return [
        encode_run([(string, string[::-1]) for string in sorted(run)]) for run in runs
    ]


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=30).map(str.encode), min_size=1), max_size=9
    )
)
def test_merge_runs_returns_sorted_strings_with_lcp_lengths(runs):
    expected = sorted(string for run in runs for string in run)
    lcps = [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *expected])]
    merged = list(merge_runs(map(decode_run, encode_runs(runs))))
    assert merged == [
        (string, lcp, string[::-1]) for string, lcp in zip(expected, lcps)
    ]


def test_merge_runs_skips_known_common_prefixes(monkeypatch):
    rng, prefix = Random(0), bytes(1_000)
    blocks = encode_runs(
        [[prefix + rng.randbytes(4) for _ in range(50)] for _ in range(8)]
    )
    compared_lengths = []
    original_common_prefix = string_sorting.common_prefix

    def spy_common_prefix(left: bytes, right: bytes, known_lcp: int) -> int:
        compared_lengths.append(
            original_common_prefix(left, right, known_lcp) - known_lcp
        )
        return known_lcp + compared_lengths[-1]

    monkeypatch.setattr(string_sorting, "common_prefix", spy_common_prefix)
    assert len(list(merge_runs(map(decode_run, blocks)))) == 400
    assert sum(length >= len(prefix) for length in compared_lengths) == len(blocks) - 1


def test_dedup_handles_threshold_lengths_periodic_text_and_edge_cases(spark):
    rng = Random(5)
    passage = generate_text(rng, 400, "abcdefgh")
    texts = [
        f"{generate_text(rng, n + 5)}{n}{passage[:399]}{n}{generate_text(rng, 90)}"
        for n in range(4)
    ]
    texts += [f"{n}{passage[500 : 900 + n]}{n}" for n in range(4)]
    texts += ["z" * 400, "y" * 401, "é" * 300]
    texts += [f"{generate_text(rng, 99)} {'ab ' * 900}{generate_text(rng, 99)}"]
    texts += [
        passage[1000:1200],
        passage[1200:1400],
        passage[1000:1400],
        passage[1500:1950] * 2,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assert_same_rows(
        substrings.remove_repeated_bytes(documents(spark, rows)),
        brute_force_substring_dedup(rows, 400),
    )


@pytest.mark.parametrize(
    ("window", "budget"),
    [
        (14, MemoryBudget()),
        (20, MemoryBudget(50, 40, 30_000, 3)),
        (64, MemoryBudget(500, 100, 10**6, 20)),
    ],
)
def test_dedup_handles_prefix_skew_and_low_memory(spark, monkeypatch, window, budget):
    monkeypatch.setattr(substrings, "MAX_RANGES", 4)
    monkeypatch.setattr(substrings, "MAX_REDUCERS", 3)
    rng = Random(window)

    def make_text(length: int) -> str:
        return "".join(rng.choices("ab", k=length))

    shared = make_text(window - 4)
    duplicate = make_text(3 * window)
    texts = [
        make_text(rng.randrange(60)) + shared + make_text(rng.randrange(60))
        for _ in range(150)
    ]
    rows = list(enumerate([*texts, *[duplicate] * 80]))
    result_df = substrings.remove_repeated_bytes(
        documents(spark, rows, 4), window, budget
    )
    assert_same_rows(result_df, brute_force_substring_dedup(rows, window))


def test_merge_handles_buckets_from_task_attempts_with_different_runs():
    rng = Random(9)
    anchoring = Anchoring.widest(20)
    budget = MemoryBudget(run_suffixes=25)
    texts = [generate_text(rng, 15).encode() for _ in range(12)] * 2
    fragments = [
        {"id": n, "digest": 0, "start": 0, "data": text} for n, text in enumerate(texts)
    ]
    settings = (
        anchoring,
        substrings._PrefixPartitioner([b"c", b"g", b"l"], frozenset(), lanes=2),
        budget,
    )
    covered = set()
    for bucket in range(8):
        rng.shuffle(fragments)
        map_output = substrings._build_sorted_runs(
            [pa.RecordBatch.from_pylist(fragments)], *settings
        )
        bucket_rows = [
            dict(zip(("bucket", "run", "settled"), row))
            for row in map_output
            if row[0] == bucket
        ]
        matches = substrings._merge_and_match(
            [pa.RecordBatch.from_pylist(bucket_rows)], *settings
        )
        covered |= {
            (n, offset)
            for n, _, start, end, _ in matches
            for offset in range(start, end)
        }
    assert len(covered) == sum(map(len, texts))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(substrings.remove_repeated_bytes(documents(spark, []))) == []


def test_dedup_preserves_utf8_boundaries_and_all_columns(spark):
    # Each pair of non-ASCII characters shares a byte, so the repeat starts and ends mid-character.
    passage = generate_text(Random(7), 30)
    edge_cases = make_edge_case_documents()[:8]
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ©{passage}è stop"),
        (3, passage),
        *edge_cases,
    ]
    deduped_df = substrings.deduplicate_substrings(
        documents(spark, rows), min_length=64
    )
    assert_same_rows(
        deduped_df,
        with_extra_columns([(1, "one  end"), (2, "two  stop"), (3, ""), *edge_cases]),
    )


def test_passages_match_whole_words_across_ascii_whitespace_variants(spark):
    rng = Random(11)
    words = generate_text(rng, 400).split()
    long_text = generate_text(rng, 15_000)
    texts = [f"{n} {' '.join(words[:50])} {n}" for n in range(3)]
    texts += [
        f"{n} {sep.join(words[60:111])} {n}"
        for n, sep in enumerate([" ", "\r\n", "\x0b "])
    ]
    texts += [sep.join(words[60:111]) for sep in ("\xa0", "\x1c", "\x85")]
    texts += [f"{n}{' '.join(words[120:171])}" for n in ("", "x")]
    texts += [f"{' '.join(words[180:231])}{n}" for n in ("", "x", "\0")]
    texts += [
        " ".join([*words[240:300], "and", *words[240:300]]),
        " ".join(words[310:370] * 2),
    ]
    texts += [
        " ".join("z" * 51),
        "y " * 52,
        " ".join("y" * 51),
        "ab cd ef " * 900,
        " " * 500,
    ]
    texts += [
        long_text,
        f"{'w' * 40_000} {long_text[20_000:70_000]}",
        long_text[:500] + " " * 70_000 + long_text[500:],
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result_df = substrings.remove_repeated_bytes(
        documents(spark, rows), passage_words=51
    )
    assert_same_rows(
        result_df.select("doc_id", "passages"), brute_force_passage_dedup(rows, 51)
    )
    assert_same_rows(result_df.drop("passages"), brute_force_substring_dedup(rows, 400))


@pytest.mark.parametrize(
    ("window", "budget"),
    [
        (8, MemoryBudget()),
        (20, MemoryBudget(50, 40, 30_000, 3)),
        (51, MemoryBudget(500, 100, 10**6, 20, 5_000)),
    ],
)
def test_passage_detection_handles_prefix_skew_and_low_memory(
    spark, monkeypatch, window, budget
):
    monkeypatch.setattr(substrings, "MAX_RANGES", 4)
    monkeypatch.setattr(substrings, "MAX_REDUCERS", 3)
    rng = Random(window)

    def make_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "ab ", "ba\n"], k=n_words))

    shared = make_text(window - 4)
    duplicate = make_text(3 * window)
    texts = [
        make_text(rng.randrange(60)) + shared + make_text(rng.randrange(60))
        for _ in range(150)
    ]
    rows = list(enumerate([*texts, *[duplicate] * 80]))
    result_df = substrings.remove_repeated_bytes(
        documents(spark, rows, 4), 1_000, budget, window
    )
    assert_same_rows(
        result_df.select("doc_id", "passages"), brute_force_passage_dedup(rows, window)
    )


def test_empty_input_returns_no_passages(spark):
    assert (
        collect_rows(
            substrings.remove_repeated_bytes(documents(spark, []), passage_words=51)
        )
        == []
    )


def test_dedup_removes_repeated_passages_when_enabled(spark):
    passage = generate_text(Random(3), 51, "abc")
    word = "w" * 400
    edge_cases = make_edge_case_documents()[:8]
    rows = [
        (1, f"é {passage} end"),
        (2, f"two {passage} or,{word}."),
        (3, word),
        *edge_cases,
    ]
    deduped_df = substrings.deduplicate_substrings(
        documents(spark, rows), passage_words=51
    )
    assert len(passage) < 400
    assert_same_rows(
        deduped_df,
        with_extra_columns([(1, "é  end"), (2, "two  or,."), (3, ""), *edge_cases]),
    )
