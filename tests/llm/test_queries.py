"""Integration tests for the named queries and the corpus pipeline on sample and empty tables."""

import hashlib
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import (
    test_language_model,
    test_pii,
    test_quality,
    test_search,
    test_simhash,
    test_substrings,
)
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
)
from tidemark.llm import queries
from tidemark.llm.corpus import checkpoint


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=[*columns])
    return list(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(data_dir) -> list[tuple]:
    return table(data_dir, "documents", "doc_id", "text")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_formatted_chats(spark, data_dir):
    rendered = {
        row.conv_id: row.text
        for row in queries.formatted_chats(spark, data_dir).collect()
    }
    for conv_id, role, text in table(
        data_dir, "conversations", "conv_id", "role", "text"
    ):
        assert f"<|im_start|>{role}\n{text}<|im_end|>\n" in rendered[conv_id]


def test_language_model_scores(spark, data_dir, texts):
    train_rows = [row for row in texts if crc32(str(row[0]).encode()) % 7 != 2]
    rows = queries.language_model_scores(spark, data_dir).collect()
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert_same_rows(
        actual, test_language_model.compute_unigram_scores(train_rows, texts)
    )
    assert {row.doc_id for row in rows if not row.held_out} == set(dict(train_rows))
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.05 * sum(row.n_tokens for row in held_out)


def test_document_quality_report(spark, data_dir, texts):
    rows = queries.document_quality_report(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(i, *test_quality.compute_reference_metrics(t)) for i, t in texts],
    )
    labels = dict(table(data_dir, "labels", "doc_id", "quality"))
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))


def test_deduplicated_lines(spark, data_dir, texts):
    rows = queries.deduplicated_lines(spark, data_dir).collect()
    output_counts = Counter(
        line for row in rows for line in row.text.split("\n") if line.strip()
    )
    input_lines = {
        line for _, text in texts for line in text.split("\n") if line.strip()
    }
    assert len(rows) == len(texts) and set(output_counts.values()) == {1}
    assert (
        len(input_lines - output_counts.keys()) == sum(row.n_near for row in rows) > 0
    )


def test_repeated_substrings(spark, data_dir, texts):
    dedup_stats = [
        (doc_id, size, size - len(deduped), len(removed), sha256(deduped))
        for doc_id, size, removed, deduped in test_substrings.brute_force_substring_dedup(
            texts, 400
        )
    ]
    expected = [
        (*stats, len(spans), sum(span["end"] - span["start"] for span in spans))
        for stats, (_, spans) in zip(
            dedup_stats, test_substrings.brute_force_passage_dedup(texts, 51)
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_repeat_over_50_words_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    long, short = (
        " ".join(f"{tag}{n}" for n in range(k)) for tag, k in (("a", 51), ("b", 50))
    )
    rows = [
        (n, f"before{n} {body} after{n}")
        for n, body in enumerate([long, long, short, short])
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    passage_stats = [(1, len(long)), (1, len(long)), (0, 0), (0, 0)]
    expected = [
        (n, len(text), 0, 0, sha256(text.encode()), *passage_stats[n])
        for n, text in rows
    ]
    assert_same_rows(queries.repeated_substrings(spark, str(tmp_path)), expected)


def test_simhash_groups(spark, data_dir, texts):
    expected = [
        (i, f"{fp:016x}", min_id)
        for i, fp, min_id in test_simhash.brute_force_simhash_dedup(texts)
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


def test_pii_report(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = test_pii.find_reference_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in test_pii.REFERENCE_RULES
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized_spans.encode())))
    assert_same_rows(queries.pii_report(spark, data_dir).drop("spans"), expected)


def test_nearest_neighbours(spark, data_dir):
    vectors = table(data_dir, "embeddings", "vec_id", "embedding")
    expected = test_search.brute_force_top_k(
        vectors, [i for i, _ in vectors if i % 100 == 0], 10
    )
    assert_same_rows(queries.nearest_neighbours(spark, data_dir), expected)


def test_mixing_rates(spark, data_dir):
    plan = queries.mixing_rates(spark, data_dir).collect()
    english_tokens = sum(row.rate * row.n_tokens * row.posteriors["en"] for row in plan)
    assert english_tokens == pytest.approx(
        0.5 * sum(row.n_tokens for row in plan), rel=0.05
    )


def test_packed_sequences(spark, data_dir, texts):
    chunks = queries.packed_sequences(spark, data_dir).collect()
    assert {row.doc_id for row in chunks} == set(dict(texts))
    assert (
        len({row.sequence_id for row in chunks})
        < 1.03 * sum(r.length for r in chunks) / 1024
    )


def test_each_stage_filters_previous_stage_output(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name == "simhash_near_dedup":
            # Line deduplication leaves no duplicate documents in this dataset, so inject one.
            duplicate_df = docs.limit(1).withColumn("doc_id", docs.doc_id + 10**6)
            docs = checkpoint(docs.union(duplicate_df))
        result_df = checkpoint(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        assert (
            set()
            < set(collect_rows(result_df.select("doc_id")))
            < set(collect_rows(docs.select("doc_id")))
        )
        docs = result_df
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    packed_df = corpus_pipeline.run(spark, data_dir).filter("piece = 0")
    assert_same_rows(packed_df.select("doc_id"), collect_rows(docs.select("doc_id")))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, data_dir, name, stage):
    result_df = stage(spark, documents(spark, make_edge_case_documents()), data_dir)
    assert collect_rows(result_df)
    assert name == "packing" or result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
    ]


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
