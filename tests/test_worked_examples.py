"""Test each report on a small synthetic dataset against hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from math import log, sqrt

import pytest

from tests.awkward import write_datasets
from tests.builders import (
    at,
    block_hash,
    fee_message,
    make_fee_sample,
    make_message,
    price_message,
    make_record,
    records,
    sample,
)
from tests.comparison import assert_same_rows, collect_rows
from tidemark.queries import discover_queries

DAY = date(2024, 3, 10)
HOUR_0 = 2024031000
HOUR_1 = 2024031001
NO_FEES = (None,) * 5


def make_price_dataset(*rows: tuple) -> dict:
    return {"price_samples": [sample("price", at(minute), usd) for minute, usd in rows]}


def make_tip_dataset(*rows: tuple) -> dict:
    samples = [
        sample("blocktip", at(minute), height, block_hash(n))
        for minute, height, n in rows
    ]
    return {"tip_samples": samples}


def fees(*rows: tuple) -> dict:
    return {"fee_samples": [make_fee_sample(at(minute), fee) for minute, fee in rows]}


def topic(*messages: str | None) -> dict:
    return {"topic_records": records(messages)}


def attempts(*rows: tuple) -> dict:
    """Build responses for poller 7 from (cycle, endpoint, attempt, status, end time, latency)."""
    return {"poll_responses": [(cycle, 7, *rest, "b") for cycle, *rest in rows]}


def line(
    order_key: int,
    supplier_key: int,
    price: float | None,
    discount: float,
    return_flag: str = "R",
) -> tuple:
    return (
        order_key,
        1,
        supplier_key,
        1,
        2.0,
        price,
        discount,
        0.5,
        return_flag,
        "F",
        datetime(1999, 1, 1),
    )


MARKET_DATASETS = (
    make_price_dataset((0, 100), (0, 110), (10, 120), (10, 120), (55, 0), (70, 200))
    | make_tip_dataset((5, 7, 1), (15, 7, 1), (20, 9, 2))
    | fees((10, 10), (20, 30), (20, 30), (21, 0), (80, 50))
)
RETAIL_DATASETS = {
    "region": [(0, "ASIA")],
    "nation": [(3, "NATION_3", 0)],
    "customer": [(1, "c", 3, 0.0, "BUILDING")],
    "supplier": [(1, "near", 3, 0.0), (2, "far", 4, 0.0)],
    "orders": [(1, 1, "F", 1.0, datetime(1998, 12, 31), "2-HIGH")],
    "lineitem": [
        line(1, 1, 100.0, 0.5),
        line(1, 9, 10.0, 0.0),
        line(8, 2, None, 0.25, "A"),
    ],
}

# Maps each query name to its input datasets and complete expected output.
EXAMPLES = {
    "hourly_market": (
        MARKET_DATASETS,
        [(HOUR_0, 4, 112.5, 100, 120, 3, 70 / 3, 30, 2, 9)],
    ),
    "hourly_coverage": (
        MARKET_DATASETS,
        [(HOUR_0, 5, 3, 4, ""), (HOUR_1, 1, 0, 1, "blocktip")],
    ),
    "hours_semi_anti": (
        MARKET_DATASETS | fees((10, 10), (80, 0)),
        [(DAY, True, 5, 1), (DAY, False, 1, 1)],
    ),
    "hour_sets": (
        MARKET_DATASETS | fees((10, 10), (20, 0)),
        [
            *(
                ("all_feeds", HOUR_0, 1),
                ("only_price", HOUR_1, 1),
                ("price_matched", HOUR_0, 2),
            ),
            *(("price_unmatched", HOUR_0, 3), ("price_unmatched", HOUR_1, 1)),
        ],
    ),
    "feed_gaps": (
        MARKET_DATASETS,
        [
            ("price", at(10), at(55), 2700.0),
            ("price", at(55), at(70), 900.0),
            ("fees", at(21), at(80), 3540.0),
        ],
    ),
    "volume_rollup": (
        make_price_dataset((0, 1)) | make_tip_dataset() | fees((1, 1), (1, 1)),
        [
            *((0, "price", DAY, 0, 1), (0, "fees", DAY, 0, 2), (4, None, DAY, 0, 3)),
            *(
                (1, "price", DAY, None, 1),
                (1, "fees", DAY, None, 2),
                (5, None, DAY, None, 3),
            ),
            *((2, "price", None, 0, 1), (2, "fees", None, 0, 2), (6, None, None, 0, 3)),
            *(
                (3, "price", None, None, 1),
                (3, "fees", None, None, 2),
                (7, None, None, None, 3),
            ),
        ],
    ),
    "unified_timeline": (
        make_price_dataset((0, 0), (0, None), (0, None))
        | make_tip_dataset((0, 7, 1))
        | fees(),
        [
            ("price", at(0), HOUR_0, 0, None, None, *NO_FEES, 1),
            ("price", at(0), HOUR_0, None, None, None, *NO_FEES, 2),
            ("blocktip", at(0), HOUR_0, None, 7, block_hash(1), *NO_FEES, 1),
        ],
    ),
    "latest_per_feed": (
        make_price_dataset((1, None), (1, 3), (1, 3), *((0, usd) for usd in range(9)))
        | make_tip_dataset()
        | fees(),
        [
            ("price", rank, "price", at(rank <= 2), HOUR_0, usd, None, None, *NO_FEES)
            for rank, usd in enumerate([3, None, 8, 7, 6, 5, 4, 3, 2, 1], start=1)
        ],
    ),
    "fee_asof_price": (
        MARKET_DATASETS,
        [
            *[(at(20), 30, at(10), 120)] * 2,
            *(
                (at(10), 10, at(10), 120),
                (at(21), 0, None, None),
                (at(80), 50, at(70), 200),
            ),
        ],
    ),
    "fees_near_block": (
        MARKET_DATASETS,
        [(7, at(5), 0, None, 1, 10.0), (9, at(20), 1, 10.0, 2, 30.0)],
    ),
    "fee_bands": (
        MARKET_DATASETS
        | {
            "fee_band_ranges": [
                (1, "low", None, 30),
                (2, "high", 30, None),
                (3, "", 60, 70),
            ]
        },
        [(DAY, 1, "low", 2, 0.4), (DAY, 2, "high", 3, 0.6), (DAY, 3, "", 0, 0.0)],
    ),
    "sql_subqueries": (
        MARKET_DATASETS | make_tip_dataset((0, 7, 1), (70, 0, 0)),
        [(HOUR_1, 200.0, 130.0, 50)],
    ),
    "price_ohlc": (
        MARKET_DATASETS,
        [(HOUR_0, 100, 120, 100, 120, 4), (HOUR_1, 200, 200, 200, 200, 1)],
    ),
    "blocks_per_hour": (MARKET_DATASETS, [(HOUR_0, 2, 7, 9, 1, 3)]),
    "block_intervals": (
        MARKET_DATASETS,
        [(7, at(5), 2, None, None, None), (9, at(20), 1, 7, 1, 900.0)],
    ),
    "difficulty_epochs": (
        make_tip_dataset((0, 2015, 1), (5, 2016, 2), (15, 2018, 3), (900, 2019, 4)),
        [(0, 1, 0, None, None), (1, 3, 1, 300.0, 1.0)],
    ),
    "block_facts": (
        MARKET_DATASETS,
        [
            (7, at(5), block_hash(1), 2, 120.0, 1, 10.0),
            (9, at(20), block_hash(2), 1, 200.0, 3, 110 / 3),
        ],
    ),
    "fee_distribution": (
        MARKET_DATASETS,
        [(DAY, 4, 30.0, 44.0, 49.4, 30.0, sqrt(800 / 3), None)],
    ),
    "fee_sigma_clip": (
        fees(*[(0, 5)] * 11, (1, 6), (2, 900)),
        [(DAY, 2, 11, 2, 5, 5, 5.0, 0.0)],
    ),
    "fee_tiers_reshape": (
        {"fee_samples": [sample("fees", at(0), 9, None, 0, None, None)]},
        [(at(0), HOUR_0, "fastest_fee", 9), (at(0), HOUR_0, "hour_fee", 0)],
    ),
    "fee_seasonality": (
        fees((0, 10), (1, 20), (7 * 1440, 60)),
        [(7, 0, 3, 2, 30.0, 37.5)],
    ),
    "fee_cost_usd": (
        make_price_dataset((0, 25_000))
        | {
            "fee_samples": [
                sample("fees", at(fee), fee, 0, 0, -1, None) for fee in (1, 10, 11)
            ]
        },
        [(DAY, "fastest_fee", 2, Decimal("0.04"), Decimal("0.35"), 0.195)],
    ),
    "fee_curve": (
        fees((0, 2), (5, 2), (9, None)),
        [
            (
                '{"fastest_fee":2,"half_hour_fee":4,"hour_fee":3,"economy_fee":2,"minimum_fee":1}',
                *([2, 4, 3, 2, 1], [-2, 1, 1, 1], False, [4, 3, 2, 2, 1], 2),
            )
        ],
    ),
    "fee_rank": (
        MARKET_DATASETS,
        [
            (DAY, 1, at(80), 50, 1, 1, 1, 0.0, 0.25),
            (DAY, 2, at(20), 30, 2, 2, 2, 1 / 3, 0.75),
            (DAY, 3, at(20), 30, 3, 2, 2, 1 / 3, 0.75),
            (DAY, 4, at(10), 10, 4, 4, 3, 1.0, 1.0),
        ],
    ),
    "top_fee_spikes": (
        fees((1, 1), (1, 1), *((0, fee) for fee in range(22))),
        [(21, at(0), 1, 1), (22, at(1), 1, 2)],
    ),
    "fee_trailing_hour": (
        MARKET_DATASETS,
        [
            (at(10), 10, 1, 10.0),
            *[(at(20), 30, 3, 70 / 3)] * 2,
            (at(80), 50, 3, 110 / 3),
        ],
    ),
    "fee_wait_savings": (
        fees((0, 50), (60, 40), (61, 10)),
        [
            *((1, 0, 1, 1, 10.0, 10), (6, 0, 1, 1, 40.0, 40), (24, 0, 1, 1, 40.0, 40)),
            *((wait_hours, 1, 2, 1, 15.0, 30) for wait_hours in (1, 6, 24)),
        ],
    ),
    "market_grid": (
        make_price_dataset((0, 4), (0, 5)) | make_tip_dataset((1, 0, 0)) | fees((5, 9)),
        [
            *((at(0), 5, None, None), (at(65), None, None, 9)),
            *((at(minute), 5, None, 9) for minute in range(5, 65, 5)),
        ],
    ),
    "price_fee_lag_correlation": (
        make_price_dataset((0, 100), (60, 90), (61, 110)) | fees((120, 20), (180, 10)),
        [
            *((1, 1, None), (2, 2, -1.0), (3, 1, None)),
            *((lag, 0, None) for lag in range(-24, 25) if lag not in (1, 2, 3)),
        ],
    ),
    "congestion_episodes": (
        make_tip_dataset((-5, 7, 1), (10, 8, 2))
        | fees((-5, 50), (0, 40), (1, 60), (5, 70), (10, 49), (15, 99)),
        [(at(-5), at(10), 4, 55.0, 70, 1)],
    ),
    "stale_price_runs": (
        make_price_dataset(
            (0, 6), *((5 * slot, 7) for slot in [*range(-2, 4), *range(5, 10)])
        ),
        [(at(-10), at(20), 7, 6)],
    ),
    "price_outliers": (
        make_price_dataset(
            (0, 99), (1, 100), (2, 100), (3, 100), (4, 101), (5, 106), (6, 107)
        ),
        [(HOUR_0, at(6), 107, 100.0, 1.0)],
    ),
    "price_returns": (
        MARKET_DATASETS,
        [
            (HOUR_0, 120, None, None, 200, None, 1.0),
            (HOUR_1, 200, HOUR_0, 120, None, 2 / 3, 5 / 3),
        ],
    ),
    "price_running": (
        make_price_dataset((-1, 99), (0, 13), *[(1, 1)] * 12),
        [
            *(
                (date(2024, 3, 9), 1, at(-1), 99, 99, 99.0),
                (DAY, 1, at(0), 13, 13, 13.0),
            ),
            *(
                (DAY, row_num, at(1), 1, 13, 1 + 12 / row_num)
                for row_num in range(2, 13)
            ),
            (DAY, 13, at(1), 1, 13, 1.0),
        ],
    ),
    "price_twap": (
        make_price_dataset((0, 100), (0, 110), (5, 120), (55, 200)),
        [(at(0), 1200.0, 137.5), (at(60), 300.0, 200.0)],
    ),
    "price_daily_risk": (
        make_price_dataset((-5, 200), (0, 100), (10, 150)),
        [(date(2024, 3, 9), 0, None, 200, 0.0), (DAY, 1, log(2), 200, 0.5)],
    ),
    "tip_consistency": (
        make_tip_dataset((0, 7, 1), (1, 7, 2), (2, 7, 2), (3, 8, 2), (4, 9, 3)),
        [
            ("height", "7", 2, 3, at(0), at(2)),
            ("hash", block_hash(2), 2, 3, at(1), at(3)),
        ],
    ),
    "tip_conflict_clusters": (
        make_tip_dataset((0, 7, 1), (0, 20, 1), (0, 20, 2), (0, 9, 2), (0, 8, 3)),
        [(7, 7, 3, 2), (9, 7, 3, 2), (20, 7, 3, 2), (8, 8, 1, 1)],
    ),
    "tip_regressions": (
        make_tip_dataset((0, 9, 1), (0, 5, 1), (60, 7, 1), (60, 7, 1), (61, 8, 1)),
        [(at(60), 7, 9, 2, 2)],
    ),
    "hash_profile": (
        {
            "tip_samples": [
                sample("blocktip", at(0), 7, raw_hash)
                for raw_hash in (
                    None,
                    "null",
                    "0" + "a" * 63,
                    " 00" + "A" * 62,
                    "é😀",
                    "é😀",
                )
            ]
        },
        [
            *(("missing", None, 2, 1, 4), ("valid", 1, 1, 1, 64)),
            *(("repairable", 2, 1, 1, 65), ("invalid", None, 2, 1, 2)),
        ],
    ),
    "coercion_audit": (
        topic(
            make_message("price", at(0), {}),
            *(
                price_message(at(0), usd)
                for usd in (None, True, 2**31, "12.9", "12", 5.0)
            ),
        ),
        [
            ("price", "timestamp", "clean", 7),
            *(
                ("price", "bitcoin.usd", name, 1)
                for name in ("absent", "json_null", "not_numeric")
            ),
            *(
                ("price", "bitcoin.usd", name, 1)
                for name in ("out_of_range", "cut", "from_string")
            ),
            ("price", "bitcoin.usd", "clean", 1),
        ],
    ),
    "payload_schema_drift": (
        {
            "topic_records": [
                make_record(
                    1,
                    make_message(
                        "fees", at(0), {"a": {"b": {"c": 1}}, "A": [{"x": 1}]}
                    ),
                    at(1),
                ),
                make_record(2, make_message("fees", at(0), {"a": {"b": None}}), at(2)),
            ]
        },
        [
            *(
                ("fees", "a", "object", 2, at(1), at(2)),
                ("fees", "A", "array", 1, at(1), at(1)),
            ),
            *(
                ("fees", "a.b", "object", 1, at(1), at(1)),
                ("fees", "a.b", "null", 1, at(2), at(2)),
            ),
        ],
    ),
    "topic_profile": (
        topic(None, "é", '{"source":"x"}'),
        [
            (None, "bad", 2, 2, 2, 0, at(0), at(0)),
            ("x", "unrouted", 1, 14, 14, 1, at(0), at(0)),
        ],
    ),
    "consumer_lag": (
        {
            "topic_records": [
                make_record(1, "a"),
                make_record(5, "é", at(2)),
                make_record(9, None, at(1)),
            ],
            "group_offsets": [("g", 0, 5), ("g", 1, 0), ("h", 0, None)],
        },
        [
            ("g", 0, 10, 2, 2, at(1)),
            ("g", 1, None, 0, 0, None),
            ("h", 0, 10, 0, 0, None),
        ],
    ),
    "cycle_completeness": (
        topic(
            *(price_message(at(minute), 1) for minute in (0, 0, 5)),
            *(make_message("blocktip", at(1), {}), fee_message(at(4.9), 0)),
        ),
        [(1, at(0), 2, 1, 1, True), (1, at(5), 1, 0, 0, False)],
    ),
    "out_of_order_audit": (
        topic(*(price_message(at(minute), 1) for minute in (0, 30, 20, 19.5, 40))),
        [(0, 3, at(19.5), at(30), 630.0)],
    ),
    "poller_clock_skew": (
        topic(*(price_message(at(minute), 1) for minute in (-9, 1, 2, 2, 3))),
        [(1, DAY, 5, 3, 1, 120, True)],
    ),
    "topic_table_reconcile": (
        MARKET_DATASETS
        | topic(*[price_message(at(0), 100)] * 2, price_message(at(10), 120)),
        [("price", HOUR_0, 3, 2, 1, 1)],
    ),
    "endpoint_health": (
        attempts(
            *[(1, "fees", 1, 429, 3_600_000, 10)] * 2,
            *(
                (1, "fees", 2, None, 3_600_001, None),
                (1, "fees", 3, 500, 3_600_002, 30),
            ),
            (2, "fees", 1, 200, 3_599_999, None),
        ),
        [
            ("fees", 3_600_000, 3, 0, 1, 1, 1, 1, 10, 30),
            ("fees", 0, 1, 1, 0, 0, 0, 1, None, None),
        ],
    ),
    "retry_backoff_audit": (
        attempts(
            *((1, "fees", 1, 429, 0, 5), (1, "fees", 2, 429, 1_005, 5)),
            *((1, "fees", 3, 500, 3_005, 5), (1, "fees", 4, 200, 9_005, None)),
            *((1, "fees", 6, 429, 10_000, 0), (1, "fees", 7, 200, 30_000, 0)),
        ),
        [
            (1, "fees", 2, 7, 1_000, 1_000, "ok"),
            (1, "fees", 3, 7, 1_995, 2_000, "too_early"),
            (1, "fees", 4, 7, None, 4_000, "not_retryable"),
            (1, "fees", 6, 7, None, 16_000, "no_predecessor"),
            (1, "fees", 7, 7, 20_000, 16_000, "over_limit"),
        ],
    ),
    "cycle_outcomes": (
        attempts(
            (1, "price", 1, 500, 0, 0),
            (2, "price", 1, 200, 0, 0),
            (2, "fees", 1, 200, 0, 0),
        ),
        [("price", "http_error", 1, 3), ("tip_height", "missing", 1, 2)],
    ),
    "star_revenue": (RETAIL_DATASETS, [(3, 1998, "NATION_3", "ASIA", 2, 60.0, 50.0)]),
    "pricing_summary": (
        RETAIL_DATASETS,
        [
            ("R", "F", 2, 4.0, 110.0, 60.0, 90.0, 2.0, 55.0, 0.25),
            ("A", "F", 1, 2.0, None, None, None, 2.0, None, 0.25),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the examples concurrently, since a single example leaves most cores idle."""
    queries = discover_queries()
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        return collect_rows(
            queries[name](spark, write_datasets(root / name, EXAMPLES[name][0]))
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
