"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Vectors are hash-partitioned into shards by id. Within a shard, each dimension's postings are
grouped into segments by quantised value. A query processes the segments of all dimensions in
descending order of impact, the magnitude of their score contribution (Anh and Moffat, 2006). The
unread segments and the quantisation error bound every score. Traversal stops only when that bound
excludes all but a few candidates from the top k; those candidates are then rescored exactly.

Queries are stored in blocks of bounded size, which tasks read from shared storage in a single job.
Each task keeps a running top k per query across shards, which raises the pruning threshold. Ties
are broken by the smaller id, and a query's own id is excluded from its results.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
are zero-padded, and rows are deduplicated by id. Scores beyond 64 bits saturate. Other columns are
ignored, and empty input produces an empty result.
"""

import io
from collections.abc import Callable, Iterable
from itertools import chain, groupby, repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from tidemark.llm.batches import Batches
from tidemark.llm.corpus import LONG_MAX, checkpoint
from tidemark.operators.layout import ensure_min_parallelism
from tidemark.session import temporary_settings

TopK = tuple[np.ndarray, np.ndarray]
"""Vector ids and exact scores, sorted by descending score."""

QUANTIZATION_SCALE = 1024
VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 8_192

# Caps shards and blocks at about 32 MB, so they hold fewer vectors as dimensionality grows.
MAX_COMPONENTS = 2**22

_LEVELS = 31
_PRUNING_CHECKPOINTS = (0.25, 0.6, 0.8, 0.9, 1.0)
_RESCORE_FRACTION = 1 / 32
_EMPTY_ARRAY = np.zeros(0, np.int64)

# Each shard or block is a single row of several MB, and Spark buffers thousands of rows by default.
_LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.cartesianProductExec.buffer.in.memory.threshold": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


class Shard(NamedTuple):
    """Vectors sorted by id, with their inverted index. Segment ``s`` has ``sizes[s]`` postings."""

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    sizes: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray
    rounding: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        steps = np.ceil(np.abs(vectors).max(axis=0, initial=1) / _LEVELS)
        levels = np.rint(vectors / steps).astype(np.int64)
        dimensions, rows = np.nonzero(levels.T)
        codes = dimensions * (2 * _LEVELS + 1) + levels[rows, dimensions] + _LEVELS
        segments, sizes = np.unique(codes, return_counts=True)
        postings = rows[np.argsort(codes, kind="stable")].astype(
            np.min_scalar_type(len(ids))
        )
        dimensions, shifted_levels = np.divmod(segments, 2 * _LEVELS + 1)
        values = (shifted_levels - _LEVELS) * steps[dimensions]
        rounding_errors = np.abs(vectors - levels * steps).max(axis=0)
        return cls(ids, vectors, postings, sizes, dimensions, values, rounding_errors)

    def top(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        running_top_k: TopK = (_EMPTY_ARRAY, _EMPTY_ARRAY),
    ) -> TopK:
        """Return the top ``k`` across this shard and the ``running_top_k`` from other shards."""
        n_dims = self.vectors.shape[1]
        query = np.pad(query[:n_dims], (0, max(0, n_dims - len(query))))
        rows, _ = self.possible_members(
            query, self.ids != query_id, k, running_top_k[1]
        )
        shard_results = self.ids[rows], _exact_inner_products(self.vectors[rows], query)
        ids, scores = map(np.concatenate, zip(running_top_k, shard_results))
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]

    def possible_members(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        k: int,
        prior_scores: np.ndarray = _EMPTY_ARRAY,
    ) -> tuple[np.ndarray, int]:
        """Return the top-k candidate rows left after pruning, and the number of postings read.

        ``prior_scores`` are the scores of vectors from other shards.
        """
        impacts = query[self.dimensions] * self.values
        rounding_errors = np.abs(query) * self.rounding
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        max_score = self._slack(impacts, order, rounding_errors)
        if eligible.sum() <= k or max_score >= LONG_MAX:
            return np.flatnonzero(eligible), 0

        starts = np.cumsum(self.sizes) - self.sizes
        cumulative_sizes = np.cumsum(self.sizes[order])
        partial_scores = np.where(eligible, 0.0, -np.inf)
        cursor = postings_read = 0
        for fraction in _PRUNING_CHECKPOINTS:
            stop = np.searchsorted(
                cumulative_sizes, fraction * cumulative_sizes[-1:].sum(), side="right"
            )
            segments = order[cursor:stop]
            sizes = self.sizes[order[cursor:stop]]
            cursor = stop
            offsets = np.repeat(starts[segments] - (np.cumsum(sizes) - sizes), sizes)
            offsets += np.arange(len(offsets))
            contributions = np.repeat(impacts[segments], sizes)
            partial_scores += np.bincount(
                self.postings.take(offsets), contributions, len(partial_scores)
            )
            postings_read += len(offsets)

            top_rows = np.argpartition(partial_scores, -k)[-k:]
            threshold = np.sort(
                np.append(
                    prior_scores, _exact_inner_products(self.vectors[top_rows], query)
                )
            )[-k]
            # The last term is a conservative margin for floating-point summation error.
            error_bound = (
                self._slack(impacts, order[cursor:], rounding_errors) + 1e-9 * max_score
            )
            candidates = np.flatnonzero(partial_scores + error_bound >= threshold)
            if len(candidates) <= k + _RESCORE_FRACTION * len(partial_scores):
                break
        return candidates, postings_read

    def _slack(
        self, impacts: np.ndarray, unread: np.ndarray, rounding_errors: np.ndarray
    ) -> float:
        """Bound the error of a partial score. Each vector has at most one posting per dimension."""
        max_impacts = np.zeros(len(rounding_errors))
        np.maximum.at(max_impacts, self.dimensions[unread], np.abs(impacts[unread]))
        return (max_impacts + rounding_errors).sum()


def build_index(
    vectors: DataFrame,
    scale: int = QUANTIZATION_SCALE,
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Index ``(vec_id, embedding)`` rows, quantising each component to ``floor(scale * x)``.

    The index is a plain table with one row per shard, so it can be persisted and reused.
    """
    return _packed(vectors, scale, shard_vectors, Shard.build)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = QUANTIZATION_SCALE,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``."""
    shards = ensure_min_parallelism(index.select(col("data").alias("shard")))
    blocks = _packed(queries, scale, block_queries, lambda *arrays: arrays)
    with temporary_settings(index.sparkSession, _LARGE_ROW_SETTINGS):
        return checkpoint(_search_blocks(shards, blocks, k))


def _search_blocks(shards: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    def search_shards(batches: Batches) -> Batches:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        for _, block_rows in groupby(rows, key=lambda row: row[0].as_py()):
            top_k = None
            for _, block, data in block_rows:
                if top_k is None:
                    query_ids, vectors = _deserialize_arrays(block.as_py())
                    top_k = [(_EMPTY_ARRAY, _EMPTY_ARRAY)] * len(query_ids)
                shard = Shard(*_deserialize_arrays(data.as_py()))
                top_k = list(map(shard.top, query_ids, vectors, repeat(k), top_k))
            ids, scores = zip(*top_k)
            result_query_ids = np.repeat(query_ids, list(map(len, ids)))
            columns = [result_query_ids, np.concatenate(ids), np.concatenate(scores)]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    # The hint avoids a broadcast: each task reads one partition of each side and cross joins them.
    pairs = (
        blocks.hint("shuffle_replicate_nl")
        .crossJoin(shards)
        .select("part", "data", "shard")
    )
    candidates = pairs.mapInArrow(
        search_shards, "query_id long, vec_id long, score long"
    )
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _packed(
    vectors: DataFrame, scale: int, size: int, build_arrays: Callable[..., tuple]
) -> DataFrame:
    """Hash-partition vectors into ``(part, data)`` rows of about ``size`` vectors each.

    ``data`` holds the serialised output of ``build_arrays`` for the ids and the quantised matrix.
    """

    def serialize_group(table: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
        embeddings = table["embedding"].take(first_indices).combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        matrix = np.zeros((len(ids), lengths.max()))
        matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        data = io.BytesIO()
        np.savez(data, *build_arrays(ids, np.floor(scale * matrix)))
        return pa.table({"part": table["part"][:1], "data": [data.getvalue()]})

    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite)
    count, n_dims = vectors.agg(
        F.count("*"), zeroifnull(F.max(F.size("embedding")))
    ).first()
    n_partitions = ceil(max(1, count / size, count * n_dims / MAX_COMPONENTS))
    partition_id = pmod(xxhash64("vec_id"), lit(n_partitions))
    partitioned = valid_vectors.select(
        partition_id.alias("part"), col("vec_id").cast("long"), "embedding"
    )
    return checkpoint(
        partitioned.groupBy("part").applyInArrow(
            serialize_group, "part long, data binary"
        )
    )


def _deserialize_arrays(data: bytes) -> Iterable[np.ndarray]:
    return np.load(io.BytesIO(data)).values()


def _exact_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued vectors.

    Doubles are only exact below 2**53, so larger sums fall back to Python integers.
    """
    if (np.abs(vectors) @ np.abs(query)).max(initial=0) < 2**52:
        return (vectors @ query).astype(np.int64)
    scores = (sum(int(a) * int(b) for a, b in zip(vector, query)) for vector in vectors)
    return np.array(
        [max(-LONG_MAX, min(score, LONG_MAX)) for score in scores], np.int64
    )
