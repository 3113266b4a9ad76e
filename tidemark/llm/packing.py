"""Pack tokenised documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The histogram of chunk lengths is bin-packed with the configuration linear
program, and each chunk is then assigned a slot by its rank among chunks of the same length. The
histogram and plan sizes are bounded by the capacity; chunks are never collected to the driver.

Null or empty text produces only the end token. Duplicate rows and null ids are packed like any
other row. Other document columns are ignored, and empty input produces an empty result.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tidemark.llm.batches import Batches, batched_udf, map_to_rows
from tidemark.llm.configuration_lp import Configuration, pack_histogram
from tidemark.llm.corpus import checkpoint
from tidemark.llm.tokenizing import BatchEncoder
from tidemark.operators.folds import total
from tidemark.operators.running import with_running_aggregates

MAX_SEQUENCE_LENGTH = 1024
CHUNKS_PER_SALT = 256

_ID_TYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token
    ids as little-endian uint32). Only a document's first chunk can be shorter than ``capacity``.
    The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def iter_chunks(batches: Batches) -> Iterator[tuple]:
        encoder = None
        for batch in filter(len, batches):
            encoder = encoder or BatchEncoder(tokenizer_json.value)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.append(ids, end_id).astype(_ID_TYPE)
                boundaries = [
                    0,
                    *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity),
                ]
                for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
                    yield doc_id, chunk_index, start, end - start, ids[
                        start:end
                    ].tobytes()

    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_to_rows(docs.select("doc_id", text), iter_chunks, schema)


def pack(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    The input requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``.
    """
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    slots = np.array(
        list(_iter_slot_assignments(pack_histogram(histogram, capacity))), np.int64
    )
    plan = pa.table(list(slots.reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS)

    assigned = _rank_within_length(chunks, histogram).join(
        broadcast(chunks.sparkSession.createDataFrame(plan)), "length"
    )
    assigned = assigned.filter(
        col("rank").between(col("first_rank"), col("end_rank") - 1)
    )
    slot_index = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, "per_sequence"
    )
    offset = col("first_offset") + slot_index % col("per_sequence") * col("length")
    return assigned.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks by ``sequence_id`` into ``ids``, ``doc_ids`` and ``lengths`` arrays."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    unpack_udf = batched_udf(
        lambda parts: np.frombuffer(b"".join(parts), _ID_TYPE), "array<long>"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        unpack_udf("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank chunks from 0 within each length, salting each length in proportion to its row count."""
    counts = Counter(histogram)
    n_salts = [
        counts[length] // CHUNKS_PER_SALT + 1
        for length in range(max(counts, default=0) + 1)
    ]
    salt = pmod(
        xxhash64("doc_id", "piece"),
        get(lit(np.array(n_salts)), col("length").cast("int")),
    )
    ranked = with_running_aggregates(
        chunks.select("length", "doc_id", "piece", struct("*").alias("row")),
        keys=["length"],
        chunks=[shiftright(salt, 16), salt],
        order=["doc_id", "piece", "row"],
        before={"rank": total(lit(1))},
    )
    return ranked.withColumn("rank", zeroifnull("rank"))


def _iter_slot_assignments(
    bins: Mapping[Configuration, int],
) -> Iterator[tuple[int, ...]]:
    """Yield a row per configuration and length that maps a rank range to sequences and offsets."""
    ranks, sequence_id = Counter(), 0
    for configuration, count in sorted(bins.items()):
        offset = 0
        for length, group in groupby(sorted(configuration, reverse=True)):
            n_slots = len(list(group))
            yield length, ranks[length], ranks[
                length
            ] + n_slots * count, n_slots, sequence_id, offset
            ranks[length] += n_slots * count
            offset += n_slots * length
        sequence_id += count
