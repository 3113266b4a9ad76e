"""Tests that sequence packing preserves all tokens, leaves no gaps and uses few sequences."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tidemark.llm import configuration_lp, packing
from tidemark.llm.tokenizing import BatchEncoder


@pytest.fixture(scope="module")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_distinct_word_encoding_matches_full_text_encoding(tokenizer_dir, name):
    rng = Random(7)
    fragments = [*"    \n\t'sdé1.<\0\x1c\x85\xa0 　😀中", "the", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    texts += [generate_text(rng, 110_000, "ab") for _ in range(3)]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    encoder = BatchEncoder((tokenizer_dir / name).read_text("utf-8"))
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**12)))
def test_bin_packing_preserves_items_and_respects_capacity(histogram):
    packed_counts = Counter()
    for configuration, count in configuration_lp.pack_histogram(histogram, 24).items():
        assert 0 < sum(configuration) <= 24 and count > 0
        for length in configuration:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_pricing_finds_highest_value_configuration_per_length():
    prices = np.zeros(11)
    prices[[3, 4, 6]] = 0.28, 0.45, 0.5
    configurations = configuration_lp.find_best_configurations(prices, [3, 4, 6])
    assert configurations == [(4, 3, 3), (4, 3, 3), (6, 4)]


def test_lp_is_near_optimal_on_best_fit_decreasing_worst_case():
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert (
        configuration_lp.pack_best_fit_decreasing(histogram, 100, {}).total() == 11_000
    )
    assert 9_000 <= configuration_lp.pack_histogram(histogram, 100).total() <= 9_005


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    rng = Random(8)
    rows = [(n, generate_text(rng, rng.randrange(50))) for n in range(80)]
    rows += [
        *make_edge_case_documents(),
        *((5_000 + n, "a hot text") for n in range(900)),
    ]
    packed_df = packing.pack(
        packing.tokenize_and_chunk(documents(spark, rows), path, 2, 64), 64
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected.append(
                (doc_id, chunk_index, max(0, end - 64), ids[max(0, end - 64) : end])
            )
    chunks = packed_df.collect()
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
        for row in chunks
    ]
    assert_same_rows(actual, expected)
    assert len({(row.sequence_id, row.offset) for row in chunks}) == len(chunks)

    lengths = [len(sequences[sequence_id]) for sequence_id in range(len(sequences))]
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 + 3


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, []), tokenizer_dir / "byte_bpe_50k.json", 2
    )
    assert collect_rows(packing.pack(chunks_df)) == []


def test_rejects_chunk_exceeding_sequence_length(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 65)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.pack(chunks_df, 64)
