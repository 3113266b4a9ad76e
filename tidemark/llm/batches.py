"""Helpers that bound the memory usage of Python tasks regardless of Arrow batch size."""

import ctypes
import platform
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterable[pa.RecordBatch]

ROWS_PER_BATCH = 256
VECTOR_BLOCKS = 64


def batched_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row, deserialising in small batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), ROWS_PER_BATCH):
            values = (
                column.slice(start, ROWS_PER_BATCH).to_pylist() for column in columns
            )
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that reads Arrow batches and yields plain tuples."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for rows in batched(func(batches), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
        release_memory()

    return df.mapInArrow(map_partition, schema)


def release_memory() -> None:
    """Return freed memory to the OS.

    Spark keeps idle Python workers alive, and they would otherwise stay at peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def slice_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array into slices of about ``target_bytes`` bytes. Longer texts are kept intact."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(
        np.diff(end_offsets // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    vector_size: int,
) -> np.ndarray:
    """Sum the ``vector_size``-element vectors that ``aggregate_partition`` returns per partition.

    Vectors are summed block by block on the executors, so only the total reaches the driver.
    """

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch(
            {"block": pa.array(list(blocks), pa.int32()), "values": values}
        )

    def compute_partial_blocks(batches: Batches) -> Batches:
        vector = aggregate_partition(batches).astype(np.float64)
        yield to_record_batch(dict(enumerate(np.array_split(vector, VECTOR_BLOCKS))))

    def sum_blocks(batches: Batches) -> Batches:
        sums = defaultdict(float)
        for batch in batches:
            for block_id, values in zip(*batch.to_pydict().values()):
                sums[block_id] += np.frombuffer(values)
        yield to_record_batch(sums)

    schema = "block int, values binary"
    num_reducers = min(VECTOR_BLOCKS, df.sparkSession.sparkContext.defaultParallelism)
    blocks_df = df.mapInArrow(compute_partial_blocks, schema).repartitionById(
        num_reducers, "block"
    )
    sums = [
        np.frombuffer(values)
        for _, values in sorted(blocks_df.mapInArrow(sum_blocks, schema).collect())
    ]
    return np.concatenate(sums) if sums else np.zeros(vector_size)
