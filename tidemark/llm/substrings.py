"""Exact substring deduplication using a distributed merge sort of suffixes.

A byte is removed if it lies in a window of ``min_length`` bytes that also occurs elsewhere in the
corpus. Windows never cross document boundaries, may overlap, and are evaluated on the original
input. Matching compares bytes rather than hashes, so the result is exact.

1. Map tasks extract suffixes at content-defined anchors, truncate them to the extent of their
   windows, and sort them into runs. Duplicates within a run are resolved map-side and shuffled once.
2. Sampled splitters range-partition each run into front-coded blocks, which are then shuffled.
3. Each reducer merges its blocks with an LCP loser tree. This produces a range of the sparse suffix
   array and its LCP array, which are scanned for repeats.
4. A prefix shared by too many distinct suffixes is a hot key. Its windows are re-sorted with denser
   anchors, whose longer shared prefixes split the group, down to single windows if necessary.

A long passage of short words can be shorter than ``min_length``. If ``passage_words`` is set, a
second pass sorts windows of that many whole words to find such passages, also exactly.

Null texts are treated as empty. Duplicate rows count as repeats of each other and are all preserved
in the output, as are rows with null ids. Long texts are sorted in overlapping fragments. Empty
input produces an empty result.
"""

import re
import struct
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, islice, pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    rand,
    sequence,
    substring,
    transform,
)

from tidemark.llm.anchors import Anchoring, WordAnchoring
from tidemark.llm.batches import Batches, batched_udf, map_to_rows, slice_by_size
from tidemark.llm.corpus import (
    DOCUMENT_KEY,
    checkpoint,
    with_document_key,
    text_bytes,
    uniform_hash,
)
from tidemark.llm.string_sorting import Entry, decode_run, encode_run, merge_runs
from tidemark.operators.layout import union_by_name, ensure_min_parallelism

MIN_LENGTH = 400
MAX_RANGES = 2**14
MAX_REDUCERS = 2**17
SAMPLES_PER_RANGE = 64

_ANCHORING_BYTES = 2**16
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WORD_PATTERN = re.compile(rb"\S+")

# A suffix's payload is its document key and span start, followed by its head (the left context).
_LOCATION_FORMAT = "<qqI"
_LOCATION_BYTES = struct.calcsize(_LOCATION_FORMAT)


class MemoryBudget(NamedTuple):
    """Per-step memory limits. These settings do not affect the result."""

    fragment_bytes: int = 2**15
    run_suffixes: int = 80_000
    bucket_bytes: int = 24 * 2**20
    group_suffixes: int = 20_000
    run_bytes: int = 64 * 2**20


class _PrefixPartitioner(NamedTuple):
    """Range partitioner for prefixes, with hash subpartitions if ``MAX_RANGES`` is insufficient."""

    splitters: list[bytes]
    hot_prefixes: frozenset[bytes]
    lanes: int

    @property
    def count(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def of(self, prefix: bytes, context: bytes) -> int:
        if prefix in self.hot_prefixes:
            return zlib.crc32(context) % self.count
        return (
            bisect_right(self.splitters, prefix) * self.lanes
            + zlib.crc32(prefix) % self.lanes
        )


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    budget: MemoryBudget = MemoryBudget(),
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, maximal ``removed`` spans and ``kept`` bytes per document.

    Removal may split a multibyte character; use :func:`deduplicate_substrings` to get text instead
    of bytes. Setting ``passage_words`` adds a ``passages`` column with the maximal input byte spans
    covered by repeats of that many words. It does not affect ``removed`` or ``kept``.
    """
    remove_spans_udf = batched_udf(
        _cut, f"removed {_SPANS_TYPE}, kept binary, passages {_SPANS_TYPE}"
    )
    data = text_bytes("row.text")
    results = _with_repeated_spans(docs, min_length, budget, passage_words).select(
        "row.doc_id",
        F.length(data).alias("n_bytes"),
        remove_spans_udf(data, "spans", "word_spans").alias("cut"),
    )
    results = results.select("doc_id", col("n_bytes").cast("long"), "cut.*")
    return results.drop("passages") if passage_words is None else results


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    budget: MemoryBudget = MemoryBudget(),
    passage_words: int | None = None,
) -> DataFrame:
    """Return all documents with repeated substrings removed, dropping any partial characters.

    If ``passage_words`` is set, repeats of that many words are also removed, regardless of size.
    """
    data = col("row.text").cast("binary")
    deduplicated_text = batched_udf(_remove_spans_from_text, "string")(
        data, "spans", "word_spans"
    )
    updated_row = col("row").withField("text", deduplicated_text).alias("row")
    return (
        _with_repeated_spans(docs, min_length, budget, passage_words)
        .select(updated_row)
        .select("row.*")
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, budget: MemoryBudget = MemoryBudget()
) -> DataFrame:
    """Return the exact ``(start, end)`` byte spans of repeats by document key. Spans may overlap."""
    anchoring = Anchoring.widest(min_length)
    return _find_repeats(
        _split_into_fragments(docs, min_length, budget.fragment_bytes),
        anchoring,
        budget,
    )


def find_repeated_word_spans(
    docs: DataFrame, min_words: int, budget: MemoryBudget = MemoryBudget()
) -> DataFrame:
    """Like :func:`find_repeated_spans`, but with windows and offsets measured in words."""
    anchoring = WordAnchoring.widest(min_words)
    data = text_bytes("row.text").alias("data")
    texts = with_document_key(docs).select(*DOCUMENT_KEY, lit(0).alias("start"), data)
    return _find_repeats(
        texts.filter(F.length("data") >= 2 * min_words - 1), anchoring, budget
    )


def _find_repeats(
    fragments: DataFrame, anchoring: Anchoring, budget: MemoryBudget
) -> DataFrame:
    spans = []
    while True:
        results = checkpoint(_sort_and_match(fragments, anchoring, budget))
        spans.append(results.filter(isnull("data")).drop("data"))
        fragments = results.filter(isnotnull("data")).drop("end")
        if fragments.isEmpty():
            return union_by_name(spans)
        fragments = ensure_min_parallelism(fragments)
        anchoring = anchoring.narrowed()


def _with_repeated_spans(
    docs: DataFrame, min_length: int, budget: MemoryBudget, passage_words: int | None
) -> DataFrame:
    def join_spans(df: DataFrame, spans: DataFrame, column_name: str) -> DataFrame:
        span_set = collect_set(array("start", "end")).alias(column_name)
        return df.join(spans.groupBy(*DOCUMENT_KEY).agg(span_set), DOCUMENT_KEY, "left")

    df = join_spans(
        with_document_key(docs), find_repeated_spans(docs, min_length, budget), "spans"
    )
    if passage_words is None:
        return df.withColumn("word_spans", lit(None).cast("array<array<int>>"))
    return join_spans(
        df, find_repeated_word_spans(docs, passage_words, budget), "word_spans"
    )


def _split_into_fragments(docs: DataFrame, window: int, size: int) -> DataFrame:
    """Split texts into overlapping fragments so that each window lies in exactly one fragment."""
    texts = with_document_key(docs).select(
        *DOCUMENT_KEY, text_bytes("row.text").alias("data")
    )
    fragments = transform(
        sequence(lit(0), F.length("data") - window, lit(size)),
        lambda start: F.struct(
            start.alias("start"),
            substring("data", start + 1, size + window - 1).alias("data"),
        ),
    )
    return texts.filter(F.length("data") >= window).select(
        *DOCUMENT_KEY, inline(fragments)
    )


def _sort_and_match(
    fragments: DataFrame, anchoring: Anchoring, budget: MemoryBudget
) -> DataFrame:
    """Run one merge sort pass, returning repeated spans (null ``data``) and unresolved fragments."""
    buckets = _build_partitioner(fragments, anchoring, budget)
    task_kwargs = {"anchoring": anchoring, "buckets": buckets, "budget": budget}
    blocks = map_to_rows(
        fragments,
        partial(_build_sorted_runs, **task_kwargs),
        "bucket int, run binary, settled array<long>",
    )
    shuffled_blocks = blocks.repartitionById(min(buckets.count, MAX_REDUCERS), "bucket")
    return map_to_rows(
        shuffled_blocks.sortWithinPartitions("bucket"),
        partial(_merge_and_match, **task_kwargs),
        "id long, digest long, start int, end int, data binary",
    )


def _build_partitioner(
    fragments: DataFrame, anchoring: Anchoring, budget: MemoryBudget
) -> _PrefixPartitioner:
    """Choose splitters from a sample of at most ``MAX_RANGES * SAMPLES_PER_RANGE`` prefixes."""
    unit_bytes = anchoring.typical_unit_bytes
    length = greatest(F.length("data") / unit_bytes, lit(anchoring.window))
    total_length, num_fragments = fragments.agg(F.sum(length), F.count("*")).first()
    num_windows = (total_length or 0) - num_fragments * (anchoring.window - 1)
    num_suffixes = num_fragments + 2 * num_windows / (anchoring.reach + 1)
    min_buckets = ceil(
        (num_windows + num_suffixes * anchoring.window)
        * unit_bytes
        / budget.bucket_bytes
    )
    num_ranges = min(
        max(min_buckets, fragments.sparkSession.sparkContext.defaultParallelism),
        MAX_RANGES,
    )

    def extract_prefixes(batches: Batches) -> Iterator[tuple[bytes]]:
        seen = set()
        for head, suffix, _ in _iter_anchor_contexts(batches, anchoring):
            if (head, suffix) not in seen:
                seen.add((head, suffix))
                yield (anchoring.prefix(suffix),)

    sample_size = num_ranges * SAMPLES_PER_RANGE
    sampled_fragments = fragments.filter(
        uniform_hash(*DOCUMENT_KEY, "start") * num_suffixes < sample_size
    )
    sampled_prefixes = map_to_rows(sampled_fragments, extract_prefixes, "prefix binary")
    sample = sorted(
        bytes(row.prefix) for row in sampled_prefixes.orderBy(rand(0)).take(sample_size)
    )
    quantiles = Counter(sample[:: max(2, len(sample) // num_ranges)][1:])
    hot_prefixes = (
        prefix
        for prefix, count in quantiles.items()
        if count > 1 and anchoring.reach > 1
    )
    return _PrefixPartitioner(
        list(quantiles), frozenset(hot_prefixes), max(1, ceil(min_buckets / num_ranges))
    )


def _iter_anchor_contexts(
    batches: Batches, anchoring: Anchoring
) -> Iterator[tuple[bytes, bytes, tuple]]:
    """Yield the head (left context), suffix and document span covered by each anchor's windows."""
    for batch in batches:
        for row_slice in slice_by_size(batch["data"], _ANCHORING_BYTES):
            locations = list(
                zip(*batch[row_slice].drop_columns("data").to_pydict().values())
            )
            for row_index, head, suffix, start, end in anchoring.suffixes(
                batch["data"][row_slice]
            ):
                doc_id, digest, offset = locations[row_index]
                yield head, suffix, (doc_id, digest, offset + start, offset + end)


def _build_sorted_runs(
    batches: Batches,
    anchoring: Anchoring,
    buckets: _PrefixPartitioner,
    budget: MemoryBudget,
) -> Iterator[tuple]:
    """Yield a sorted block and a flat list of map-side duplicate spans for each run and bucket.

    Bucket assignment depends only on content, so each bucket receives all data for its suffixes
    even if a retried task forms different runs.
    """
    contexts = _iter_anchor_contexts(batches, anchoring)
    while run := _collect_occurrences(
        islice(contexts, budget.run_suffixes), budget.run_bytes
    ):
        entries_by_bucket = defaultdict(list)
        for suffix, head in sorted(run):
            entries_by_bucket[
                buckets.of(anchoring.prefix(suffix), head + suffix)
            ].append((suffix, head))
        while entries_by_bucket:
            bucket, entries = entries_by_bucket.popitem()
            block, duplicate_spans = [], []
            for suffix, head in entries:
                spans = run.pop((suffix, head))
                block.append(
                    (suffix, struct.pack(_LOCATION_FORMAT, *spans[0][:3]) + head)
                )
                duplicate_spans += spans if len(spans) > 1 else []
            yield bucket, encode_run(block), list(
                chain.from_iterable(_merge_spans(sorted(duplicate_spans)))
            )


def _collect_occurrences(
    contexts: Iterable[tuple], remaining_bytes: int
) -> dict[tuple[bytes, bytes], list[tuple]]:
    spans = defaultdict(list)
    for head, suffix, span in contexts:
        spans[suffix, head].append(span)
        remaining_bytes -= len(head) + len(suffix)
        if remaining_bytes <= 0:
            break
    return spans


def _merge_and_match(
    batches: Batches,
    anchoring: Anchoring,
    buckets: _PrefixPartitioner,
    budget: MemoryBudget,
) -> Iterator[tuple]:
    """Merge a task's sorted runs and find repeats, one bucket at a time."""
    blocks = (block for batch in batches for block in zip(*batch.to_pydict().values()))
    for _, bucket_blocks in groupby(blocks, key=itemgetter(0)):
        runs = []
        for _, run, duplicate_spans in bucket_blocks:
            runs.append(decode_run(run))
            yield from ((*span, None) for span in batched(duplicate_spans, 4))
        yield from _match_suffix_range(merge_runs(runs), anchoring, buckets, budget)


def _match_suffix_range(
    entries: Iterable[Entry],
    anchoring: Anchoring,
    buckets: _PrefixPartitioner,
    budget: MemoryBudget,
) -> Iterator[tuple]:
    """Find repeats in a range of the suffix array, deferring hot groups to the next pass."""
    entries = (
        (suffix, anchoring.units_before(suffix, lcp), payload)
        for suffix, lcp, payload in entries
    )
    for group, is_complete in _group_by_prefix(
        entries, anchoring.shared, budget.group_suffixes
    ):
        is_complete = (
            is_complete and anchoring.prefix(group[0][0]) not in buckets.hot_prefixes
        )
        if is_complete and len(group) == 1:
            continue
        suffixes, lcps, payloads = zip(*group)
        heads = [payload[_LOCATION_BYTES:] for payload in payloads]
        if is_complete:
            heads = list(map(anchoring.units, heads))
            for index, (left, right) in _longest_matches(
                heads, lcps, anchoring
            ).items():
                *key, start = struct.unpack_from(_LOCATION_FORMAT, payloads[index])
                anchor = start + len(heads[index])
                yield *key, anchor - left, anchor + right, None
            continue
        for head, suffix, payload in zip(heads, suffixes, payloads):
            *key, start = struct.unpack_from(_LOCATION_FORMAT, payload)
            # When reach is 1, the shared prefix covers the full window, so every entry is a repeat.
            data = head + suffix
            end = start + anchoring.units_before(data, len(data))
            yield *key, start, end, data if anchoring.reach > 1 else None


def _group_by_prefix(
    entries: Iterable[Entry], min_lcp: int, most: int
) -> Iterator[tuple[list[Entry], bool]]:
    """Yield ``(group, is_complete)`` per shared prefix, splitting groups larger than ``most``."""
    group, is_complete = [], True
    for entry in entries:
        shares_prefix = entry[1] >= min_lcp
        if group and (not shares_prefix or len(group) == most):
            yield group, is_complete and not shares_prefix
            group, is_complete = [], not shares_prefix
        group.append(entry)
    if group:
        yield group, is_complete


def _longest_matches(
    heads: Sequence[Sequence], lcps: Sequence[int], anchoring: Anchoring
) -> dict[int, tuple[int, int]]:
    """Return the left and right extents from each anchor of repeats at least one window long.

    Suffixes in an LCP interval match to the right up to its depth. Sorting them by reversed head
    puts each next to its longest left match, which avoids an all-pairs comparison.
    """
    reversed_heads = [head[::-1] for head in heads]
    extents = {}
    for depth, indices in _lcp_intervals(lcps):
        min_left = anchoring.window - depth
        candidates = sorted(
            (i for i in indices if len(heads[i]) >= min_left),
            key=reversed_heads.__getitem__,
        )
        for pair in pairwise(candidates):
            head_a = reversed_heads[pair[0]]
            head_b = reversed_heads[pair[1]]
            if head_a[:min_left] == head_b[:min_left]:
                left = (
                    len(head_a)
                    if head_a == head_b
                    else anchoring.common_units(head_a, head_b, min_left)
                )
                for index in pair:
                    best_left, right = extents.get(index, (0, depth))
                    extents[index] = max(best_left, left), right
    return extents


def _lcp_intervals(lcps: Sequence[int]) -> Iterator[tuple[int, range]]:
    """Yield ``(depth, indices)`` for each internal node of a group's suffix tree, in post-order."""
    stack = []
    for index, lcp in enumerate([*lcps[1:], -1], start=1):
        first = index - 1
        while stack and stack[-1][0] > lcp:
            depth, first = stack.pop()
            yield depth, range(first, index)
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, first))


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ``(*key, start, end)`` spans. The input must be sorted."""
    merged = []
    for *key, start, end in spans:
        if merged and merged[-1][:-2] == key and start <= merged[-1][-1]:
            merged[-1][-1] = max(merged[-1][-1], end)
        else:
            merged.append([*key, start, end])
    return merged


def _retained_segments(data: bytes, removed_spans: list[list[int]]) -> Iterator[bytes]:
    boundaries = [0, *chain.from_iterable(removed_spans), len(data)]
    return (data[start:end] for start, end in batched(boundaries, 2))


def _word_spans_to_byte_spans(
    data: bytes, word_spans: list[list[int]] | None
) -> Iterator[tuple[int, int]]:
    """Merge word spans and yield the byte span of each, from its first word through its last."""
    words = _WORD_PATTERN.finditer(data)
    words_consumed = 0
    for start, end in _merge_spans(sorted(word_spans or [])):
        first, last = islice(
            words, start - words_consumed, end - words_consumed, end - start - 1
        )
        yield first.start(), last.end()
        words_consumed = end


def _cut(
    data: bytes, spans: list[list[int]] | None, word_spans: list[list[int]] | None
) -> tuple[list[tuple], bytes, list[tuple]]:
    removed_spans = _merge_spans(sorted(spans or []))
    passages = list(_word_spans_to_byte_spans(data, word_spans))
    return (
        list(map(tuple, removed_spans)),
        b"".join(_retained_segments(data, removed_spans)),
        passages,
    )


def _remove_spans_from_text(
    data: bytes | None,
    spans: list[list[int]] | None,
    word_spans: list[list[int]] | None,
) -> str | None:
    if data is None:
        return None
    spans = [*(spans or []), *map(list, _word_spans_to_byte_spans(data, word_spans))]
    segments = _retained_segments(data, _merge_spans(sorted(spans)))
    return "".join(segment.decode(errors="ignore") for segment in segments)
