"""Tests that indexed top-k vector search exactly matches brute-force search."""

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, collect_rows
from tests.query_plans import get_plan
from tidemark.llm import search
from tidemark.llm.corpus import checkpoint
from tidemark.llm.search import Shard

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(rows, query_ids, k: int):
    vectors = {
        vec_id: [floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and isfinite(x) for x in vector)
    }
    for query_id in vectors.keys() & set(query_ids):
        scores = {
            i: sum(a * b for a, b in zip(v, vectors[query_id]))
            for i, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize("spread", [0, 1, 40, 5_000])
@pytest.mark.parametrize("density", [0.1, 1.0])
def test_shard_top_k_is_exact_with_ties_negatives_and_zeros(spread, density):
    rng = np.random.default_rng(spread)
    vectors = np.rint(rng.normal(0, spread, (700, 12))) * (
        rng.random((700, 12)) < density
    )
    shard = Shard.build(np.arange(700), vectors)
    for query_id in range(25):
        scores = vectors @ vectors[query_id]
        top_ids = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:7]
        actual = shard.top(query_id, vectors[query_id], 7)
        assert (actual[0].tolist(), actual[1].tolist()) == (
            top_ids,
            scores[top_ids].tolist(),
        )


def test_postings_scan_terminates_early():
    vectors = np.rint(
        np.random.default_rng(0).standard_t(2, (4_000, 16)).clip(-30, 30) * 100
    )
    shard = Shard.build(np.arange(4_000), vectors)
    candidates, postings_read = shard.possible_members(vectors[0], shard.ids != 0, 5)
    assert len(candidates) < 200 and postings_read <= 0.6 * len(shard.postings)


def test_high_scores_from_other_shards_reduce_postings_read():
    vectors = np.rint(np.random.default_rng(2).normal(0, 100, (4_000, 64)))
    shard = Shard.build(np.arange(4_000), vectors)
    query = vectors[0]
    _, baseline_reads = shard.possible_members(query, shard.ids != 0, 5)
    _, seeded_reads = shard.possible_members(
        query, shard.ids != 0, 5, np.full(5, int(query @ query))
    )
    assert seeded_reads < baseline_reads


def test_breaks_ties_across_shards_by_smallest_id():
    vectors, query = np.ones((50, 2)), np.ones(2)
    partial_top_k = Shard.build(np.arange(1, 100, 2), vectors).top(-1, query, 4)
    ids, scores = Shard.build(np.arange(0, 100, 2), vectors).top(
        -1, query, 4, partial_top_k
    )
    assert (ids.tolist(), scores.tolist()) == ([0, 1, 2, 3], [2] * 4)


def test_index_splits_when_vectors_exceed_max_components(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_COMPONENTS", 1_000)
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.5] * 40) for vec_id in range(100)], VECTOR_SCHEMA
    )
    assert search.build_index(vectors_df).count() == 4


def test_sharded_block_search_matches_brute_force_with_edge_cases(spark):
    vectors = (
        np.random.default_rng(1).normal(0, 0.2, (300, 8)).astype(np.float32).tolist()
    )
    edge_cases = [
        None,
        [],
        [1.0],
        [0.5] * 11,
        [None, 1.0],
        [float("nan")],
        [float("-inf")],
        [2.0**40] * 2,
    ]
    rows = [
        *enumerate([*edge_cases, *vectors, *[vectors[0]] * 150], -3),
        (10, vectors[5]),
        (None, [9.0]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {"part": lit(1), "score": lit(1)}
    )
    index = search.build_index(vectors_df, shard_vectors=160)
    result_df = search.search(
        index, vectors_df.filter("vec_id < 30"), 10, block_queries=15
    )
    assert_same_rows(result_df, brute_force_top_k(rows, range(-3, 30), 10))


def test_query_blocks_avoid_broadcast_and_share_spark_jobs(spark, monkeypatch):
    rows = list(
        enumerate(np.random.default_rng(3).normal(size=(60, 4)).astype("f4").tolist())
    )
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    sc = spark.sparkContext
    index = search.build_index(vectors_df, shard_vectors=5)
    plans = []
    job_counts = []
    monkeypatch.setattr(sc, "broadcast", lambda _: pytest.fail("a block was broadcast"))
    monkeypatch.setattr(
        search, "checkpoint", lambda df: plans.append(get_plan(df)) or checkpoint(df)
    )
    for block_size in (60, 6):
        last_job_id = max(sc.statusTracker().getJobIdsForGroup())
        result_df = search.search(index, vectors_df, 3, block_queries=block_size)
        job_counts.append(max(sc.statusTracker().getJobIdsForGroup()) - last_job_id)
        assert_same_rows(result_df, brute_force_top_k(rows, range(60), 3))
    assert job_counts[1] < 2 * job_counts[0]
    assert "CartesianProduct" in plans[-1] and "Broadcast" not in "".join(plans)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(spark, size):
    rows = [(vec_id, [-1.0 * vec_id, 0.5]) for vec_id in range(size)]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    actual = collect_rows(search.search(search.build_index(vectors_df), vectors_df, 10))
    assert_same_rows(actual, brute_force_top_k(rows, range(size), 10))


def test_scores_saturate_on_int64_overflow():
    shard = Shard.build(np.arange(3), np.array([[1e30], [-1e30], [0.0]]))
    assert shard.top(9, np.array([1e30]), 2)[1].tolist() == [2**63 - 1, 0]
