"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half
that radius intersect. Each distinct fingerprint is exploded into the variants in its half-radius
ball, the variants are shuffled, and collisions become graph edges. Fingerprints are deduplicated
first, which bounds each bucket by the ball size (65 for a distance of two), regardless of how many
documents share a text.

Null or blank texts have fingerprint zero and are matched like any other. Duplicate rows each appear
in the report and belong to the same group. A null id is never the component id of a group that has
a non-null id. Empty input produces an empty result.
"""

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, lit, struct, when

from tidemark.llm.batches import batched_udf
from tidemark.llm.corpus import DOCUMENT_KEY, checkpoint, with_document_key, text_bytes
from tidemark.operators.components import connected_components
from tidemark.operators.layout import skew_aware_join, ensure_min_parallelism

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BITS = 64

_HASH_BATCH_SIZE = 2**16 - 1


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash, the bitwise strict majority of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = data.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = (
        np.fromiter(digests, "V8").view(np.uint8).reshape(-1, FINGERPRINT_BITS // 8)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE]).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return verified ``(fingerprint, hub)`` edges connecting fingerprints within ``max_distance``.

    The ``fingerprint`` column must be unique. A bucket's hub is its smallest fingerprint within
    ``max_distance // 2`` of the variant. Every member is within ``max_distance`` of the hub, so
    linking to it gives the same connected components as comparing all pairs in the bucket.
    """
    flip_mask = explode(lit(_hamming_ball_masks((max_distance + 1) // 2))).alias(
        "flips"
    )
    variants = fingerprints.select("fingerprint", flip_mask).select(
        col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "flips"
    )
    original = col("variant").bitwiseXOR(col("flips"))
    hub = F.min(when(bit_count("flips") <= max_distance // 2, original))
    collisions = variants.select(
        original.alias("fingerprint"),
        hub.over(Window.partitionBy("variant")).alias("hub"),
    )
    pairs = collisions.filter(col("fingerprint") != col("hub")).distinct()
    return pairs.filter(
        bit_count(col("fingerprint").bitwiseXOR(col("hub"))) <= max_distance
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's lowest id) per document."""
    groups = _with_group_representatives(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the lowest id, with all columns."""
    groups = _with_group_representatives(docs, shingle_words, max_distance)
    is_representative = (col("id") == col("leader.id")) & (
        col("digest") == col("leader.digest")
    )
    representatives = checkpoint(groups.filter(is_representative).select(*DOCUMENT_KEY))
    retained_docs = with_document_key(docs).join(
        representatives, DOCUMENT_KEY, "left_semi"
    )
    return retained_docs.dropDuplicates(DOCUMENT_KEY).select("row.*")


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key and fingerprint, with its group's minimum key as ``leader``."""
    fingerprint_udf = batched_udf(lambda data: fingerprint(data, shingle_words), "long")
    fingerprint_col = fingerprint_udf(text_bytes("row.text")).alias("fingerprint")
    fingerprints = checkpoint(
        with_document_key(docs).select(*DOCUMENT_KEY, "row.doc_id", fingerprint_col)
    )
    distinct_fingerprints = ensure_min_parallelism(
        checkpoint(fingerprints.select("fingerprint").distinct())
    )
    edges = checkpoint(link_similar_fingerprints(distinct_fingerprints, max_distance))
    components = connected_components(edges, "fingerprint", "hub").toDF(
        "fingerprint", "root"
    )
    labeled_docs = fingerprints.join(components, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = labeled_docs.groupBy("root").agg(
        F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("leader")
    )
    return skew_aware_join(labeled_docs, representatives, ["root"])


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` bits set."""
    bit_positions = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
