"""Building blocks for an LCP-aware merge sort: front-coded runs and an LCP loser tree.

LCP is the length of the longest common prefix of a string and its predecessor. See
Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

Entry = tuple[bytes, int, object]
"""A ``(string, lcp, payload)`` tuple."""


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes already match."""
    end = min(len(left), len(right))
    for stop in (min(known + 24, end), end):
        difference = int.from_bytes(left[known:stop]) ^ int.from_bytes(
            right[known:stop]
        )
        if difference:
            return stop - (difference.bit_length() + 7) // 8
        known = stop
    return end


def encode_run(entries: Sequence[tuple[bytes, bytes]]) -> bytes:
    """Front-code sorted ``(string, payload)`` pairs by omitting shared prefixes, then compress."""
    lcps = [
        0,
        *(
            common_prefix(previous[0], entry[0])
            for previous, entry in pairwise(entries)
        ),
    ]
    suffixes = [string[lcp:] for (string, _), lcp in zip(entries, lcps)]
    payloads = [payload for _, payload in entries]
    sizes = np.array(
        [len(entries), *lcps, *map(len, suffixes), *map(len, payloads)], "<u4"
    )
    return zstandard.compress(b"".join([sizes.tobytes(), *suffixes, *payloads]))


def decode_run(block: bytes) -> Iterator[Entry]:
    """Yield the entries of an encoded run, reusing the stored LCPs."""
    data = zstandard.decompress(block)
    count = int.from_bytes(data[:4], "little")
    sizes = np.frombuffer(data, "<u4", 3 * count, offset=4).reshape(3, count)
    suffix_offset = 4 + sizes.nbytes
    payload_offset = suffix_offset + int(sizes[1].sum())
    string = b""
    for lcp, suffix_size, payload_size in zip(*sizes.tolist()):
        string = string[:lcp] + data[suffix_offset : suffix_offset + suffix_size]
        yield string, lcp, data[payload_offset : payload_offset + payload_size]
        suffix_offset += suffix_size
        payload_offset += payload_size


def merge_runs(runs: Iterable[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree, yielding entries with updated LCPs.

    Each run's head tracks its LCP with the string it last lost to. Along the winner's path, that
    string is the one just emitted, so the longer LCP wins without a string comparison. Strings are
    compared only when their LCPs are equal, starting after the shared prefix.
    """
    runs = list(runs)
    sentinel = (b"", -1, None)
    heads = [next(run, sentinel) for run in runs]
    lcps = [lcp for _, lcp, _ in heads]
    losers: list[int | None] = [None] * len(runs)

    def replay_matches(winner: int) -> int | None:
        node = (len(runs) + winner) >> 1
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = winner
                return None
            if lcps[opponent] > lcps[winner]:
                losers[node], winner = winner, opponent
            elif lcps[opponent] == lcps[winner] >= 0:
                winner_key = heads[winner][0]
                opponent_key = heads[opponent][0]
                lcp = common_prefix(winner_key, opponent_key, lcps[winner])
                if opponent_key[lcp : lcp + 1] < winner_key[lcp : lcp + 1]:
                    losers[node], winner = winner, opponent
                lcps[losers[node]] = lcp
            node >>= 1
        return winner

    winner = None
    for run_index in range(len(runs)):
        winner = replay_matches(run_index)
    while winner is not None and lcps[winner] >= 0:
        string, _, payload = heads[winner]
        yield string, lcps[winner], payload
        heads[winner] = next(runs[winner], sentinel)
        lcps[winner] = heads[winner][1]
        winner = replay_matches(winner)
