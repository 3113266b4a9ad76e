"""Test reports with parameter values other than those used by their named queries.

Each case overrides one parameter and applies the same change to the text of the SQL definition.
"""

from datetime import timedelta
from functools import partial

import pytest

from tests.comparison import assert_matches_sql
from tidemark.definitions import load_definition
from tidemark.plans import blocks, fee_series, market, prices, tip_quality
from tidemark.sources.datasets import load

CASES = {
    "price_twap": (
        partial(prices.time_weighted_prices, max_hold=timedelta(seconds=20)),
        ["price_samples"],
        ("10 MINUTE", "20 SECOND"),
    ),
    "market_grid": (
        partial(market.on_common_grid, max_age=timedelta(minutes=3)),
        ["price_samples", "tip_samples", "fee_samples"],
        ("60 MINUTE", "3 MINUTE"),
    ),
    "fee_cost_usd": (
        partial(market.transaction_costs, virtual_bytes=99_999),
        ["fee_samples", "price_samples"],
        ("* 140", "* 99999"),
    ),
    "fees_near_block": (
        partial(blocks.fees_around_blocks, reach=timedelta(hours=50)),
        ["tip_samples", "fee_samples"],
        ("10 MINUTE", "50 HOUR"),
    ),
    "congestion_episodes": (
        partial(market.congested_periods, min_slots=1),
        ["fee_samples", "tip_samples"],
        (">= 3", ">= 1"),
    ),
    "fee_wait_savings": (
        partial(fee_series.savings_by_waiting, wait_hours=[2, 500]),
        ["fee_samples"],
        ("[1, 6, 24]", "[2, 500]"),
    ),
    "top_fee_spikes": (
        partial(fee_series.highest_fees, skip=0, count=3),
        ["fee_samples"],
        ("21 AND 120", "1 AND 3"),
    ),
    "tip_regressions": (
        partial(tip_quality.regressions, memory=timedelta(minutes=5)),
        ["tip_samples"],
        ("60 MINUTE", "5 MINUTE"),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_respects_parameter_override(spark, awkward_dir, name):
    report_fn, datasets, (default_sql, override_sql) = CASES[name]
    assert default_sql in load_definition(name)
    result_df = report_fn(*(load(spark, awkward_dir, dataset) for dataset in datasets))
    assert_matches_sql(
        result_df, load_definition(name).replace(default_sql, override_sql), awkward_dir
    )
