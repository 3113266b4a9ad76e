"""Test that estimates stay within their error bounds, even when input exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.comparison import collect_rows
from tidemark.feeds import FEE_TIERS
from tidemark.plans import sketches
from tidemark.sources.datasets import dataset_path, load


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory) -> str:
    """Write synthetic datasets whose cardinality far exceeds sketch capacity."""
    output_dir = tmp_path_factory.mktemp("wide")
    time_expr = "TIMESTAMP_NTZ '2024-02-29' + id * INTERVAL '1' SECOND"
    tier_exprs = [
        f"int(pmod(xxhash64(id, {n}), 1e6)) AS {tier}"
        for n, tier in enumerate(FEE_TIERS)
    ]
    # One poller has a third of the records, one just over 2 percent and one just under 1 percent.
    poller_expr = "if(id % 49 = 0, -1, if(id % 101 = 0, -2, if(id % 3 = 0, -3, id)))"
    tip_exprs = ["id div 2 AS block_height", "hex(id) AS block_hash"]
    exprs_by_dataset = {
        "tip_samples": [f"{time_expr} AS event_time", *tip_exprs],
        "fee_samples": [f"{time_expr} AS event_time", *tier_exprs],
        "topic_records": [f"{time_expr} AS append_time", f"{poller_expr} AS poller_id"],
    }
    for name, exprs in exprs_by_dataset.items():
        spark.range(120_000).selectExpr(exprs).write.parquet(
            dataset_path(output_dir, name)
        )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "wide_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = defaultdict(lambda: (set(), set()))
    for _, ts, _, height, block_hash in collect_rows(
        load(spark, data_dir, "tip_samples")
    ):
        for period in [
            ("day", ts.date()),
            ("month", ts.date().replace(day=1)),
            ("all", None),
        ]:
            exact[period][0].update([height] if (height or 0) > 0 else [])
            exact[period][1].update([block_hash] if block_hash is not None else [])
    rows = collect_rows(sketches.approx_distinct_blocks(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(exact.keys())
    for grain, start, *estimates in rows:
        for estimate, values in zip(estimates, exact[grain, start]):
            assert estimate == pytest.approx(len(values), rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = defaultdict(list)
    for _, ts, _, *fees in collect_rows(load(spark, data_dir, "fee_samples")):
        for tier, fee in zip(FEE_TIERS, fees):
            for period in (
                (f"{ts.year:04}-{ts.month:02}", "all") if (fee or 0) > 0 else ()
            ):
                exact[tier, period].append(fee)
    rows = collect_rows(sketches.approx_fee_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(exact.keys())
    for tier, period, sample_count, *estimates in rows:
        values = sorted(exact[tier, period])
        assert sample_count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.005) * sample_count + 1
            assert upper_rank >= (probability - 0.005) * sample_count - 1


def test_heavy_hitters_include_frequent_pollers_and_exclude_rare_ones(spark, data_dir):
    rows = collect_rows(
        load(spark, data_dir, "topic_records").select("append_time", "poller_id")
    )
    exact = Counter((ts.date(), poller) for ts, poller in rows)
    daily_counts = Counter(ts.date() for ts, _ in rows)
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.heavy_pollers(spark, data_dir))
    }
    assert heavy_hitters.keys() >= {
        key for key, count in exact.items() if count >= 0.02 * daily_counts[key[0]]
    }
    for (day, poller), (day_total, estimate) in heavy_hitters.items():
        assert day_total == daily_counts[day] and exact[day, poller] >= 0.01 * day_total
        assert abs(estimate - exact[day, poller]) <= 0.005 * day_total
