"""Test each operator against a brute-force reference implementation."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import at
from tests.comparison import assert_same_rows, connect_duckdb
from tidemark.definitions import load_definition
from tidemark.functions.clock import EPOCH, MINUTE, SECOND
from tidemark.functions.numbers import floor_div
from tidemark.operators import layout
from tidemark.operators.asof import asof_join
from tidemark.operators.clipping import sigma_clipped_ranges
from tidemark.operators.components import connected_components
from tidemark.operators.copies import (
    ROWS_PER_PAGE,
    expand_by_count,
    expand_with_row_numbers,
)
from tidemark.operators.folds import max_fold, lowest, total
from tidemark.operators.histograms import (
    interpolated_quantile,
    nearest_rank_quantile,
    with_cumulative_counts,
)
from tidemark.operators.neighbours import with_bounded_window
from tidemark.operators.running import with_running_aggregates
from tidemark.operators.sliding import with_sliding_aggregates
from tidemark.operators.smoothing import with_exponential_moving_averages
from tidemark.operators.streaks import label_streaks
from tidemark.operators.stretches import with_prefix_sums, aggregate_between_boundaries
from tidemark.plans.fee_levels import fee_sigma_clip
from tidemark.plans.prices import price_ema

TIME_SERIES_SCHEMA = "event_time timestamp_ntz, value int"


def generate_time_series(count: int, seed: int) -> list[tuple]:
    """Generate rows before and after the epoch, many within a microsecond of a minute boundary."""
    rng = Random(seed)

    def random_timestamp():
        offset_us = rng.choice([0, 0, 1, -1, 30_000_000, rng.randrange(60_000_000)])
        return EPOCH + timedelta(minutes=rng.randrange(-40, 40), microseconds=offset_us)

    return [(random_timestamp(), rng.randrange(50)) for _ in range(count)]


def value_counts(groups: dict) -> list[tuple]:
    return [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_aggregates_span_two_chunk_levels(spark):
    rng = Random(1)
    rows = [
        (key, position, rng.choice([None, *range(-9, 9)]))
        for key in "ab"
        for position in rng.sample(range(-500, 500), 150)
    ]
    actual = with_running_aggregates(
        spark.createDataFrame(rows, "key string, position bigint, value int"),
        keys=["key"],
        chunks=[floor_div("position", 100), floor_div("position", 10)],
        order=["position"],
        before={"sum": total("value"), "high": max_fold("value")},
        after={"low": lowest("value")},
    )

    def expected_row(key, position, value):
        non_null = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [v for p, v in non_null if p < position]
        following_min = min((v for p, v in non_null if p > position), default=None)
        preceding_aggs = (sum(preceding), max(preceding)) if preceding else (None, None)
        return key, position, value, *preceding_aggs, following_min

    assert_same_rows(actual, [expected_row(*row) for row in rows])


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("own_time", [False, True])
@pytest.mark.parametrize(("fold", "reduce"), [(total, sum), (lowest, min)])
def test_sliding_aggregates_with_multiple_window_widths(
    spark, ahead, own_time, fold, reduce
):
    rows = generate_time_series(300, seed=2)
    widths = [MINUTE, 7 * MINUTE]
    windows = {f"w{i}": (fold("value"), width) for i, width in enumerate(widths)}
    samples_df = spark.createDataFrame(rows, TIME_SERIES_SCHEMA)

    def expected_agg(ts, width):
        deltas = [
            (other_ts - ts if ahead else ts - other_ts, value)
            for other_ts, value in rows
        ]
        window_values = [
            v for d, v in deltas if timedelta(0) <= d <= width and (d or own_time)
        ]
        return reduce(window_values) if window_values else None

    actual = with_sliding_aggregates(
        samples_df, windows, ahead=ahead, include_own_time=own_time
    )
    counts = Counter(rows).items()
    assert_same_rows(
        actual,
        [(t, v, n, *(expected_agg(t, w) for w in widths)) for (t, v), n in counts],
    )


def test_sliding_aggregates_reject_fractional_minute_widths(spark):
    with pytest.raises(ValueError, match="minutes"):
        with_sliding_aggregates(
            spark.createDataFrame([], TIME_SERIES_SCHEMA),
            {"w": (total("value"), timedelta(seconds=90))},
        )


@pytest.mark.parametrize("grain", [MINUTE, 2 * SECOND])
@pytest.mark.parametrize("seconds", [0, 90, 600])
def test_asof_join_matches_latest_quote_within_tolerance(spark, seconds, grain):
    tolerance = timedelta(seconds=seconds)
    rows = [(ts, value % 2) for ts, value in generate_time_series(200, seed=3)]
    quotes = [(ts, value % 2, value) for ts, value in generate_time_series(60, seed=4)]
    schema = "event_time timestamp_ntz, key int"
    actual = asof_join(
        spark.createDataFrame(rows, schema),
        spark.createDataFrame([*quotes, (EPOCH, 0, None)], f"{schema}, v int"),
        keys=["key"],
        value="v",
        quoted_at="quoted",
        tolerance=tolerance,
        grain=grain,
    )

    def expected_row(ts, key):
        candidates = [
            (t, v) for t, k, v in quotes if k == key and ts - tolerance <= t <= ts
        ]
        return ts, key, *max(candidates, default=(None, None))

    assert_same_rows(actual, [expected_row(*row) for row in rows])


def test_prefix_sums_include_only_strictly_earlier_events(spark):
    events = [*generate_time_series(400, seed=5), (at(0), 7)]
    boundaries = [*generate_time_series(120, seed=6), (at(0), 0), (at(1), 0)]
    actual = with_prefix_sums(
        spark.createDataFrame(boundaries, "event_time timestamp_ntz, label int"),
        spark.createDataFrame(events, TIME_SERIES_SCHEMA),
        {"sum": F.sum("value")},
    )
    expected = [
        (b, label, sum(v for t, v in events if t < b)) for b, label in boundaries
    ]
    assert_same_rows(actual, expected)


def test_aggregate_between_boundaries_assigns_events_to_latest_boundary(spark):
    events = [*generate_time_series(400, seed=5), (at(0), 7), (EPOCH - 99 * MINUTE, 7)]
    boundaries = generate_time_series(120, seed=6)
    expected = Counter()
    for ts, value in events:
        if preceding := [boundary for boundary in boundaries if boundary[0] <= ts]:
            expected[max(preceding)[1]] += value
    actual = aggregate_between_boundaries(
        spark.createDataFrame(boundaries, "event_time timestamp_ntz, label int"),
        "label",
        spark.createDataFrame(events, TIME_SERIES_SCHEMA),
        {"sum": F.sum("value")},
    )
    assert_same_rows(actual, expected.items())


def test_streaks_span_chunks_and_end_at_gaps_and_value_changes(spark):
    position = col("id")
    df = (
        spark.range(-5_000, 9_000)
        .filter(position != 4_096)
        .withColumn("kind", position >= 8_191)
    )
    streaks = label_streaks(df, "id", same=["kind"]).groupBy("kind", "streak")
    spans_df = streaks.agg(F.min("id"), F.max("id")).drop("kind", "streak")
    assert_same_rows(spans_df, [(-5_000, 4_095), (4_097, 8_190), (8_191, 8_999)])


def test_bounded_window_spans_chunk_boundaries(spark):
    positions = [
        p for boundary in (0, 4_096) for p in range(boundary - 8, boundary + 8) if p % 5
    ]
    actual = with_bounded_window(
        spark.createDataFrame([(p,) for p in positions], "p int"),
        "p",
        lambda window: {"sum": F.sum("p").over(window.rangeBetween(-3, 2))},
        back=3,
        ahead=2,
    )
    expected = [(p, sum(q for q in positions if -3 <= q - p <= 2)) for p in positions]
    assert_same_rows(actual, expected)


def test_expand_by_count_spreads_hot_key_across_tasks(spark):
    groups = [("hot", 60 * ROWS_PER_PAGE + 1), ("page", ROWS_PER_PAGE), (None, 1)]
    expanded_df = expand_by_count(
        spark.createDataFrame(groups, "name string, copies bigint")
    )
    assert_same_rows(expanded_df.groupBy("name").count(), groups)
    assert largest_task_share(expanded_df) < 0.3


def test_expand_with_row_numbers_looks_back_across_pages(spark):
    sizes = [ROWS_PER_PAGE - 2, 1, 1, 1, 2 * ROWS_PER_PAGE, 3]
    groups = [
        ("day", value, sum(sizes[:value]), size) for value, size in enumerate(sizes)
    ]
    actual = expand_with_row_numbers(
        spark.createDataFrame(
            groups, "key string, value int, rows_before bigint, copies bigint"
        ),
        ["key"],
        look_back=3,
        moving=lambda window: {"sum": F.sum("value").over(window)},
    )
    values = [value for value, size in enumerate(sizes) for _ in range(size)]
    expected = [
        ("day", v, n + 1, sum(values[max(0, n - 3) : n + 1]))
        for n, v in enumerate(values)
    ]
    assert_same_rows(actual, expected)


def test_quantiles_from_counts_are_exact(spark):
    rng, probabilities = Random(7), (0.07, 0.5, 0.99)
    groups = {
        size: sorted(rng.choices(range(300), k=size))
        for size in (1, 2, 3, 100, 101, 1_000)
    }
    counts = [*value_counts(groups), (3, None, 9)]
    with_nulls_df = spark.createDataFrame(counts, "size int, value int, copies bigint")
    quantile_fns = (interpolated_quantile, nearest_rank_quantile)
    quantiles = [
        quantile_fn("value", p) for quantile_fn in quantile_fns for p in probabilities
    ]
    actual = (
        with_cumulative_counts(with_nulls_df, ["size"], "value")
        .groupBy("size")
        .agg(*quantiles)
    )

    def expected_row(size, values):
        nearest_rank_values = [
            values[ceil(Fraction(str(p)) * size) - 1] for p in probabilities
        ]
        return size, *np.quantile(values, probabilities).tolist(), *nearest_rank_values

    assert_same_rows(actual, [expected_row(*group) for group in groups.items()])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(8)
    chain = rng.sample(range(1_000), 200)
    edges = [*zip(chain, chain[1:]), (7_000, 7_000)]
    edges += [(5_000, leaf) for leaf in range(2_000, 2_300)]
    edges += [
        (rng.randrange(8_000, 8_200), rng.randrange(8_000, 8_200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(
        actual, [(n, min(nodes)) for n, nodes in components.items() if n != min(nodes)]
    )


def exponential_moving_average(values: list, alpha: float) -> list[float]:
    averages = [float(values[0])]
    for value in values[1:]:
        averages.append(alpha * value + (1 - alpha) * averages[-1])
    return averages


def test_ema_continues_across_chunks_and_gaps(spark):
    rng = Random(9)
    alphas = {"quick": 0.9, "slow": 0.001}
    positions = [*range(-600, 900), *range(10**9, 10**9 + 50_000, 777)]
    values = [rng.choice([1, 2**31 - 1, 40_000]) for _ in positions]
    series_df = spark.createDataFrame(list(zip(positions, values)), "p bigint, v int")
    expected = zip(
        positions,
        values,
        *(exponential_moving_average(values, alpha) for alpha in alphas.values()),
    )
    assert_same_rows(
        with_exponential_moving_averages(series_df, "p", "v", alphas), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_price_ema_matches_recurrence(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    starts, closes = zip(
        *sorted(
            connect_duckdb(data_dir).execute(load_definition("slot_closes")).fetchall()
        )
    )
    expected = zip(
        starts,
        closes,
        exponential_moving_average(closes, 2 / 13),
        exponential_moving_average(closes, 2 / 289),
    )
    assert_same_rows(price_ema(spark, data_dir), expected)


def clip(values: list[int]) -> tuple[list[int], int]:
    passes = 0
    while True:
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return inliers, passes
        values, passes = inliers, passes + 1


def test_sigma_clipping_is_exact_and_iterates_until_convergence(spark):
    groups = {
        "single": [5],
        "exactly_on_the_limit": [1] * 9 + [2**31 - 1],
        "just_beyond": [1] * 10 + [2],
        "both_tails": [*range(-20, 20), -900, 300, 5_000, 2**31 - 1],
        **{
            f"ladder_{n}": [0] * 40 + [5**power for power in range(n)]
            for n in (5, 6, 7, 12, 13)
        },
    }
    counts_df = spark.createDataFrame(
        value_counts(groups), "name string, value int, copies bigint"
    )
    actual = sigma_clipped_ranges(counts_df, "name", "value")
    results = {name: clip(values) for name, values in groups.items()}
    expected = [
        (name, min(inliers), max(inliers), passes)
        for name, (inliers, passes) in results.items()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_fee_sigma_clip_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_fees = connect_duckdb(data_dir).execute(
        "SELECT event_time::DATE, list(fastest_fee)"
        " FROM fee_samples WHERE fastest_fee > 0 GROUP BY 1"
    )
    expected = []
    for day, fees in daily_fees.fetchall():
        inliers, passes = clip(fees)
        stats = (
            min(inliers),
            max(inliers),
            float(np.mean(inliers)),
            float(np.std(inliers)),
        )
        expected.append((day, passes, len(inliers), len(fees) - len(inliers), *stats))
    assert_same_rows(fee_sigma_clip(spark, data_dir), expected)


@pytest.mark.parametrize("limit", [100, 3])
def test_key_filter_predicate_and_join_return_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(layout, "MAX_PUSHED_VALUES", limit)
    key_filter = layout.build_key_filter(
        spark.range(0, 50, 5).union(spark.range(1)), "id"
    )
    assert_same_rows(key_filter(spark.range(20)), [(0,), (5,), (10,), (15,)])


def test_ema_on_series_much_longer_than_effective_window(spark):
    rng = Random(9)
    alphas = {"fast": 0.999, "slow": 0.6}
    rows = [
        (position, rng.uniform(1, 99))
        for position in sorted(rng.sample(range(60_000), 3_000))
    ]
    expected, averages = [], [rows[0][1]] * len(alphas)
    for position, value in rows:
        averages = [
            a * value + (1 - a) * prev for a, prev in zip(alphas.values(), averages)
        ]
        expected.append((position, value, *averages))
    series_df = spark.createDataFrame(rows, "place bigint, value double")
    assert_same_rows(
        with_exponential_moving_averages(series_df, "place", "value", alphas), expected
    )
