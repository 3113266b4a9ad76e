"""Content-defined anchors that make a sparse suffix array exact for fixed-length windows.

A window's anchor is the position with the minimum hash among its first ``reach`` bytes (winnowing;
Schleimer et al., 2003). It depends only on the window's bytes, so identical windows have their
anchors at the same offset, and the suffixes at those anchors have a common prefix of at least
``shared`` bytes. Adjacent windows usually share an anchor, giving about two per ``reach`` bytes.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import get_bytes_and_offsets
from tidemark.llm.string_sorting import common_prefix

Suffixes = Iterator[tuple[int, bytes, bytes, int, int]]
"""One ``(row_index, left_context, suffix, start, end)`` tuple per anchor.

The anchor's windows span ``start`` to ``end``, and the anchor splits that span into
``left_context`` and ``suffix``.
"""

NGRAM_SIZE = 8

_MAX_PERIOD = 24
_NARROWING = 8
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_WHOLE_WORDS = re.compile(rb".{1,32768}\S*", re.DOTALL)
_TO_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_SPACES = re.compile(rb"   *")
_CHUNKS_PER_BATCH = 64


class Anchoring(NamedTuple):
    """Anchor selection for windows of ``window`` units, where a unit is one byte."""

    window: int
    reach: int

    typical_unit_bytes = 1

    @classmethod
    def widest(cls, window: int) -> "Anchoring":
        if window < NGRAM_SIZE:
            raise ValueError(f"windows must be at least {NGRAM_SIZE} bytes long")
        return cls(
            window,
            window - max(NGRAM_SIZE, min(NGRAM_SIZE + _MAX_PERIOD, window // 2)) + 1,
        )

    @property
    def shared(self) -> int:
        return self.window - self.reach + 1

    def narrowed(self) -> "Anchoring":
        """Return a copy with a smaller ``reach``, giving more anchors and longer shared prefixes.

        When ``reach`` is 1, every suffix is an anchor.
        """
        return self._replace(reach=max(1, self.reach // _NARROWING))

    def prefix(self, suffix: bytes) -> bytes:
        """Return the first ``shared`` units of ``suffix``."""
        return suffix[: self.shared]

    def units(self, data: bytes) -> Sequence:
        return data

    def units_before(self, data: bytes, end: int) -> int:
        """Count the complete units in the first ``end`` bytes."""
        return end

    def common_units(self, left: Sequence, right: Sequence, known_length: int) -> int:
        return common_prefix(left, right, known_length)

    def suffixes(self, texts: pa.Array) -> Suffixes:
        spans_by_text = self.stretches(*get_bytes_and_offsets(texts))
        for row_index, (data, spans) in enumerate(
            zip(texts.to_pylist(), spans_by_text)
        ):
            for start, anchor, end in spans:
                yield row_index, data[start:anchor], data[anchor:end], start, end

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Iterator[tuple[int, int, int]]]:
        """Yield each text's ``(start, anchor, end)`` spans, one per run of same-anchor windows.

        ``offsets`` gives the text boundaries in ``data``. Each text must be at least a window long.
        """
        anchors = self._anchors(data)
        for start, end in zip(offsets[:-1], offsets[1:]):
            text_anchors = anchors[start : end - self.window + 1]
            bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(text_anchors[1:] != text_anchors[:-1]) + 1,
                    [len(text_anchors)],
                ]
            )
            starts = bounds[:-1]
            ends = bounds[1:] + (self.window - 1)
            yield zip(
                starts.tolist(), (text_anchors[starts] - start).tolist(), ends.tolist()
            )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor for each window start, using a sliding minimum computed by doubling."""
        keys = self._priorities(data) & np.uint64(0xFFFFFFFF00000000)
        keys |= np.arange(len(keys), dtype=np.uint64)
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        return keys.astype(np.uint32)

    def _priorities(self, data: np.ndarray) -> np.ndarray:
        """Compute a priority hash for each position from at most ``shared`` bytes.

        N-grams that repeat within a short period rank last. Otherwise, the windows overlapping
        periodic text would select an anchor in every period.
        """
        hashes = (
            np.ndarray(len(data) - NGRAM_SIZE + 1, "<u8", data, strides=1)
            * _GOLDEN_RATIO_64
        )
        max_period = min(_MAX_PERIOD, self.shared - NGRAM_SIZE)
        count = len(hashes) - max_period
        fingerprints = (hashes >> np.uint64(40)).astype(np.uint16)
        is_repeated = np.zeros(count, bool)
        for period in range(1, max_period + 1):
            is_repeated |= fingerprints[:count] == fingerprints[period : period + count]
        priorities = hashes[:count] >> np.uint64(1)
        priorities[is_repeated] |= np.uint64(1 << 63)
        return priorities


class WordAnchoring(Anchoring):
    """Anchor selection for windows of words separated by any whitespace. Offsets are in words.

    Anchors are selected from a one-byte checksum of each word. Suffixes contain the original words,
    each followed by one space, so counting the spaces in a common prefix gives its word count.
    """

    typical_unit_bytes = 6

    @classmethod
    def widest(cls, window: int) -> "WordAnchoring":
        if window < NGRAM_SIZE:
            raise ValueError(f"windows must be at least {NGRAM_SIZE} words long")
        return cls(window, window - max(NGRAM_SIZE, window // 4) + 1)

    def prefix(self, suffix: bytes) -> bytes:
        return suffix.removesuffix(suffix.split(b" ", self.shared)[-1])

    def units(self, data: bytes) -> Sequence:
        return data.split()

    def units_before(self, data: bytes, end: int) -> int:
        return data.count(b" ", 0, end)

    def common_units(self, left: Sequence, right: Sequence, known_length: int) -> int:
        end = min(len(left), len(right))
        return next((i for i in range(known_length, end) if left[i] != right[i]), end)

    def suffixes(self, texts: pa.Array) -> Suffixes:
        for batch in batched(self._pieces(texts), _CHUNKS_PER_BATCH):
            row_indices, offsets, word_counts, chunks = zip(*batch)
            data = b"".join(chunks)
            chunk_starts = np.cumsum([0, *word_counts])
            buffer = np.frombuffer(data, np.uint8)
            word_bounds = np.concatenate([[0], np.flatnonzero(buffer == ord(" ")) + 1])
            spans_by_chunk = self.stretches(
                np.add.reduceat(buffer, word_bounds[:-1], dtype=np.uint8), chunk_starts
            )
            for row_index, offset, chunk_start, spans in zip(
                row_indices, offsets, chunk_starts, spans_by_chunk
            ):
                byte_pos = memoryview(word_bounds[chunk_start:])
                for start, anchor, end in spans:
                    left_context = data[byte_pos[start] : byte_pos[anchor]]
                    suffix = data[byte_pos[anchor] : byte_pos[end]]
                    yield row_index, left_context, suffix, offset + start, offset + end

    def _pieces(self, texts: pa.Array) -> Iterator[tuple[int, int, int, bytes]]:
        """Split texts into chunks, yielding ``(row_index, offset, word_count, chunk)`` for each.

        Chunks overlap so that every window is fully contained in exactly one chunk.
        """
        for row_index, text in enumerate(texts.to_pylist()):
            offset, chunk = 0, b""
            for match in _WHOLE_WORDS.finditer(text):
                chunk = _SPACES.sub(
                    b" ", chunk + match[0].translate(_TO_SPACES) + b" "
                ).lstrip()
                word_count = chunk.count(b" ")
                if word_count >= self.window:
                    yield row_index, offset, word_count, chunk
                    offset += word_count - self.window + 1
                    chunk = b" ".join(chunk.rsplit(b" ", self.window)[1:])
