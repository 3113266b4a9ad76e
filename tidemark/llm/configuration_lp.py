"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one bin. The LP (Gilmore and Gomory, 1961)
minimises the number of bins while covering the demand for each length. It is solved by
multiplicative weights: each length's dual price is multiplied by a power of its demand-to-coverage
ratio, and a configuration's usage is exponential in the total price of its items. New
configurations come from a knapsack over the prices (column generation). The solution is then
rounded, and the remaining items are packed with best-fit decreasing.

The running time depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain, compress

import numpy as np

Configuration = tuple[int, ...]

PRICING_PASSES = 24
UPDATES_PER_PASS = 120
TEMPERATURES = (0.02, 0.002)

_MIN_USAGE_FRACTION = 2e-3


def pack_histogram(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Pack exactly the items in ``histogram`` and return the bin count for each configuration."""
    return round_solution(solve(histogram, capacity), histogram, capacity)


def solve(histogram: Mapping[int, int], capacity: int) -> dict[Configuration, float]:
    """Return fractional bin counts per configuration that approximately cover the demand."""
    lengths = sorted(histogram)
    demand = np.zeros(capacity + 1)
    demand[lengths] = [histogram[length] for length in lengths]
    prices = np.arange(capacity + 1) / capacity * (demand > 0)
    usage = {(n,) * (capacity // n): demand[n] / (capacity // n) for n in lengths}
    for temperature in np.geomspace(*TEMPERATURES, PRICING_PASSES if lengths else 0):
        for configuration in find_best_configurations(prices, lengths):
            max_bins = min(
                demand[n] / copies for n, copies in Counter(configuration).items()
            )
            usage.setdefault(configuration, temperature * max_bins)
        usage, prices = _update_dual_prices(usage, prices, demand, temperature)
    return usage


def find_best_configurations(
    prices: np.ndarray, lengths: list[int]
) -> list[Configuration]:
    """Solve an unbounded knapsack for the highest-priced configuration containing each length."""
    capacity = len(prices) - 1
    item_values = np.full(capacity + 1, -np.inf)
    item_values[lengths] = prices[lengths]
    best_values = np.zeros(capacity + 1)
    best_items = [()]
    for size in range(1, capacity + 1):
        values = item_values[size:0:-1] + best_values[:size]
        # Break ties in favour of the longest item, since short items are needed to fill gaps.
        remainder = int(np.argmax(values >= values.max() - 1e-12))
        is_better = values[remainder] > best_values[size - 1]
        best_values[size] = values[remainder] if is_better else best_values[size - 1]
        best_items.append(
            (size - remainder, *best_items[remainder]) if is_better else best_items[-1]
        )
    return [
        tuple(sorted((n, *best_items[capacity - n]), reverse=True)) for n in lengths
    ]


def round_solution(
    usage: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Round bin counts down, capped by the available items, then pack the rest with best fit."""
    remaining, bins = Counter(histogram), Counter()
    for configuration in sorted(usage, key=lambda c: (-sum(c), -usage[c])):
        required = Counter(configuration)
        num_bins = min(
            int(usage[configuration]),
            *(remaining[n] // copies for n, copies in required.items())
        )
        if num_bins:
            bins[configuration] = num_bins
            remaining.subtract({n: copies * num_bins for n, copies in required.items()})
    return pack_best_fit_decreasing(+remaining, capacity, bins)


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, bins: Mapping[Configuration, int]
) -> Counter[Configuration]:
    """Add items to the bins by decreasing length, placing each in the fullest bin it fits."""
    bin_groups = sorted(
        (capacity - sum(contents), contents, num_bins)
        for contents, num_bins in bins.items()
    )
    bin_groups.append((capacity, (), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, contents, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            remaining -= num_filled * items_per_bin
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * length,
                    contents + (length,) * items_per_bin,
                    num_filled,
                ),
            )
            if num_filled < num_bins:
                insort(bin_groups, (free_space, contents, num_bins - num_filled))
    packed = Counter()
    for _, contents, num_bins in bin_groups:
        packed[contents] += num_bins
    del packed[()]
    return packed


def _update_dual_prices(
    usage: dict[Configuration, float],
    prices: np.ndarray,
    demand: np.ndarray,
    temperature: float,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Update dual prices over the current configurations and prune those with negligible usage."""
    item_lengths = np.fromiter(chain.from_iterable(usage), np.intp)
    config_indices = np.repeat(np.arange(len(usage)), list(map(len, usage)))
    initial_usage = np.array(list(usage.values()))
    for _ in range(UPDATES_PER_PASS):
        profits = np.bincount(config_indices, prices[item_lengths]) - 1
        new_usage = initial_usage * np.exp(np.clip(profits / temperature, -30, 30))
        coverage = np.bincount(item_lengths, new_usage[config_indices], len(demand))
        prices = prices * ((demand + 1e-12) / (coverage + 1e-12)) ** temperature
    usage_fractions = np.zeros(len(usage))
    np.maximum.at(
        usage_fractions,
        config_indices,
        new_usage[config_indices] / coverage[item_lengths],
    )
    return (
        dict(
            compress(
                zip(usage, new_usage.tolist()), usage_fractions > _MIN_USAGE_FRACTION
            )
        ),
        prices,
    )
