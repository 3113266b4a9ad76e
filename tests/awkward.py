"""Generators for small edge-case datasets. All data is synthetic.

Timestamps cluster around slot, hour, day, lookback and epoch boundaries. Values include nulls,
zeros, negatives and type maximums. Rows are duplicated, and messages are deliberately corrupted.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    at,
    block_hash,
    compact,
    fee_message,
    make_fee_sample,
    make_message,
    price_message,
    sample,
    write_parquet_file,
)
from tidemark.functions.clock import EPOCH, epoch_millis
from tidemark.sources.datasets import dataset_path

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
EDGE_CASE_NUMBERS = [None, 0, -1, INT_MAX, -INT_MAX - 1]
EDGE_CASE_JSON_VALUES = [
    *(
        None,
        True,
        False,
        "true",
        "",
        "n/a",
        "+5",
        "007",
        " 12 ",
        "12.9",
        "1e2",
        [7],
        {"v": 7},
    ),
    *(
        12.9,
        -12.9,
        0.4,
        30.0,
        1e22,
        INT_MAX,
        INT_MAX + 1,
        2**53 + 1,
        str(LONG_MAX),
        LONG_MAX + 1,
    ),
]
EDGE_CASE_HASHES = [
    None,
    "",
    "null",
    block_hash(255).upper(),
    f" {block_hash(7)} ",
    block_hash(9) + "\n",
]
EDGE_CASE_HASHES += ["0" * 64, "abc", "<html>é🜚</html>"]
BAD_MESSAGES = [
    *(None, "", "{bad", "[1]", "{}"),
    *('{"source":"fees"}', '{"source":"fees","timestamp":1}'),
]
EDGE_CASE_ENVELOPE_FIELDS = {
    "source": [None, 5, "PRICE", "fee", "", ["price"]],
    "timestamp": [None, "soon", "1710037800000", -1, 1.5, True, 10**15, 10**20],
    "data": [
        *(None, {"bitcoin": {"usd": 1}}, "", " ", "[1]", "null", "<html>", "{", "{}"),
        *('{"bitcoin":{"usd":1,"usd":2}}', '{"bitcoin":{},"bitcoin":5}'),
    ],
}
EDGE_CASE_LINES = [
    *("id,name,price", "1,plain,2.5", "1,plain,2.5", "", "  \t", ",,", "7", "8,short"),
    *(
        "+5,signed,-.5",
        " 6,padded , 1.5 ",
        "2147483648,big,1e3",
        "\\N,\\N,\\N",
        "٣,digits,٣",
    ),
    *('3,"quoted, name",1', "4,back\\,5.", "5,nan,NaN", "6,suffix,1.5f", "7,hex,0x1p3"),
    *("#8,hash,8", "9,a,1,extra", "9,li\r\nne,2", "10, ,Infinity", "11,霧石,1E-2"),
    *("12,\x00nul,1", "13,commas,2" + "," * 1_100_000, "14,\uffffa,2.5", "\x01"),
]


def write_datasets(data_dir: Path, datasets: dict[str, list[tuple]]) -> str:
    for name, rows in datasets.items():
        write_parquet_file(Path(dataset_path(data_dir, name)), name, rows)
    return str(data_dir)


def generate_datasets(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    prices = _generate_prices(rng)
    return {
        "price_samples": prices,
        "tip_samples": _generate_tips(rng),
        "fee_samples": _generate_fees(rng),
        "topic_records": _generate_topic_records(rng, prices),
        "poll_responses": _generate_responses(rng),
        "price_archive": _generate_price_archive(rng),
        "group_offsets": [
            *(
                ("table_writer", p, o)
                for p, o in [(0, 2**30), (1, None), (2, 0), (4, 7), (9, 5)]
            ),
            *(("audit_export", p, o) for p, o in [(0, 2**29), (1, None), (2, 2**50)]),
            *(
                ("other", p, o)
                for p, o in [(0, 2**30), (1, 2**50), (2, -(2**63)), (3, 2**28)]
            ),
        ],
        "fee_band_ranges": [
            *((1, "any", None, None), (2, "low", None, 20), (3, "top", INT_MAX, None)),
            *(
                (4, "mid", 20, 50),
                (5, "mid", 49, 51),
                (6, "none", 30, 30),
                (7, "reversed", 60, 10),
            ),
        ],
        "delimited_lines": list(enumerate(EDGE_CASE_LINES)),
        **_generate_retail_tables(rng),
        **_generate_benchmark_tables(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp, usually on or near a five-minute boundary around midnight and a DST gap."""
    base = rng.choices([at(0), EPOCH, at(days=-20), at(days=3)], [12, 1, 1, 1])[0]
    jitter = rng.choice(
        [0, 0, 0, 1, -1, 1_000, 120_000_000, rng.randrange(300_000) * 1_000]
    )
    return base + timedelta(minutes=5 * rng.randrange(-25, 50), microseconds=jitter)


def _maybe_edge_case(rng: Random, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Add duplicates, one heavily repeated row for skew, and rows with a wrong tag or hour key."""
    wrong_hour_rows = [
        (tag, time, 2024030815, *values) for tag, time, _, *values in rows[:3]
    ]
    rows = [
        *rows,
        *rng.choices(rows, k=30),
        *[rows[-1]] * 150,
        *wrong_hour_rows,
        ("other", *rows[0][1:]),
    ]
    rng.shuffle(rows)
    return rows


def _generate_slots(first: int, last: int, holes: tuple[int, ...]) -> list[datetime]:
    """Return slot times, excluding ``holes``, around a midnight that :func:`_random_timestamp` avoids."""
    return [
        at(5 * slot, days=-2) for slot in range(first, last + 1) if slot not in holes
    ]


def _generate_prices(rng: Random) -> list[tuple]:
    prices = (
        _maybe_edge_case(rng, EDGE_CASE_NUMBERS, rng.randrange(40_000, 40_050))
        for _ in range(220)
    )
    random_rows = [sample("price", _random_timestamp(rng), usd) for usd in prices]
    stale_rows = [
        sample("price", time, 41_000) for time in _generate_slots(-9, 13, holes=(-3, 8))
    ]
    epoch_rows = [
        sample("price", EPOCH + timedelta(minutes=5 * n + 4), 7) for n in range(-4, 4)
    ]
    # Boundary cases: a price exactly 1% from the median in one hour, exactly six MADs in the next.
    prices_by_hour = [
        [1_000, 1_000, 1_000, 1_010, 1_011],
        [99, 99, 100, 100, 101, 106, 107],
    ]
    boundary_rows = [
        sample("price", at(60 * n, days=-5), usd)
        for n in (0, 1)
        for usd in prices_by_hour[n]
    ]
    hot_key_row = sample("price", at(30), 40_001)
    return (
        _add_duplicates(rng, [*random_rows, *stale_rows, *epoch_rows, hot_key_row])
        + boundary_rows
    )


def _generate_tips(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(220):
        time = _random_timestamp(rng)
        height = (
            4_090
            + (time - at(0)) // timedelta(minutes=10) % 400
            + rng.choice([0, 0, -1, -2])
        )
        digest = _maybe_edge_case(
            rng, EDGE_CASE_HASHES, block_hash(height + (rng.random() < 0.1))
        )
        edge_case_heights = [None, 0, -1, 2**53 + 1, LONG_MAX]
        rows.append(
            sample(
                "blocktip",
                time,
                _maybe_edge_case(rng, edge_case_heights, height),
                digest,
            )
        )
    chained_heights = rng.sample(range(9_000, 9_100), 12)
    for hash_id, pair in enumerate(
        zip(chained_heights, chained_heights[1:]), start=10**6
    ):
        rows += [
            sample("blocktip", at(days=-2), height, block_hash(hash_id))
            for height in pair
        ]
    return _add_duplicates(rng, rows)


def _generate_fees(rng: Random) -> list[tuple]:
    def random_fee_curve() -> list[int | None]:
        fastest_fee = rng.choice([8, 20, 49, 50, 51, 90, rng.randrange(5, 200)])
        return [
            _maybe_edge_case(rng, EDGE_CASE_NUMBERS, fastest_fee * weight // 5)
            for weight in (5, 4, 3, 2, 1)
        ]

    random_rows = [
        sample("fees", _random_timestamp(rng), *random_fee_curve()) for _ in range(300)
    ]
    congested_rows = [
        make_fee_sample(time, 50 + time.minute % 2)
        for time in _generate_slots(-5, 8, holes=(2, 5))
    ]
    retention_cutoff_row = make_fee_sample(at(days=-1), 9)
    hot_key_row = make_fee_sample(at(40), 33)
    return _add_duplicates(
        rng, [*random_rows, *congested_rows, retention_cutoff_row, hot_key_row]
    )


def _message(rng: Random) -> str | None:
    time = _random_timestamp(rng)
    height = rng.randrange(4_090, 4_100)
    digest = block_hash(height + rng.randrange(2))
    tip = {
        "height": _maybe_edge_case(rng, EDGE_CASE_JSON_VALUES, str(height)),
        "hash": _maybe_edge_case(rng, [*EDGE_CASE_HASHES, 5, True, []], digest),
    }
    fee = _maybe_edge_case(
        rng, EDGE_CASE_JSON_VALUES, rng.choice([1, 35, 36, 49, 50, 80])
    )
    quote = {
        "usd": 9.5,
        "eur": _maybe_edge_case(rng, EDGE_CASE_JSON_VALUES, 8),
        "cache": {"hit": True},
    }
    duplicate_path_payload = {"bitcoin": quote, "bitcoin.cache": {}}
    envelope = {
        "source": "price",
        "timestamp": epoch_millis(time),
        "data": '{"bitcoin":{"usd":5}}',
    }
    corrupt_field = rng.choice(list(envelope))
    return rng.choice(
        [
            *[
                price_message(
                    time,
                    _maybe_edge_case(rng, EDGE_CASE_JSON_VALUES, rng.randrange(90, 95)),
                )
            ]
            * 3,
            *[fee_message(time, fee)] * 3,
            *[make_message("blocktip", time, tip)] * 2,
            *[
                compact(
                    envelope
                    | {
                        corrupt_field: rng.choice(
                            EDGE_CASE_ENVELOPE_FIELDS[corrupt_field]
                        )
                    }
                )
            ]
            * 2,
            make_message(
                "price", time, rng.choice([{"bitcoin": quote}, duplicate_path_payload])
            ),
            make_message(
                "backlog",
                time,
                {"count": rng.choice(EDGE_CASE_JSON_VALUES), "vsize": 2**40},
            ),
            _maybe_edge_case(
                rng, BAD_MESSAGES, fee_message(time, rng.choice(EDGE_CASE_JSON_VALUES))
            ),
        ]
    )


def _generate_topic_records(rng: Random, prices: list[tuple]) -> list[tuple]:
    messages = [_message(rng) for _ in range(700)]
    messages += [*rng.choices(messages, k=60), *BAD_MESSAGES]
    messages += [price_message(time, usd) for _, time, _, usd in prices[:60]]
    rng.shuffle(messages)
    rows = []
    for record_id, message in enumerate(messages):
        jitter = rng.choice([0, 0, 0, 1, -1])
        time = at(
            15 * rng.randrange(-20, 20),
            days=rng.choice([0, 2, 4, 5]),
            microseconds=jitter,
        )
        poller = rng.choice([1, 1, 2, 3])
        key = rng.choice([None, "price", "fees"])
        rows.append(
            (record_id, rng.randrange(4), record_id << 21, time, poller, key, message)
        )
    # Exactly at its consumer group's offset, exactly at midnight, and exactly ten minutes late.
    boundary_row = (
        len(rows),
        4,
        7,
        at(days=4),
        4,
        "price",
        price_message(at(-10, days=4), 1),
    )
    return [*rows, boundary_row]


def _generate_responses(rng: Random) -> list[tuple]:
    bodies = {
        "price": '{"bitcoin":\r\n{"usd":42283.58}}',
        "tip_height": "800000\n",
        "tip_hash": block_hash(3),
        "fees": '{"fastestFee":30,"halfHourFee":25}',
        "Fees": "{}",
    }
    rows = []
    for cycle in range(70):
        fetched_at_ms = epoch_millis(_random_timestamp(rng))
        for endpoint in rng.sample(list(bodies), rng.choice([4, 5, 5])):
            attempts = _maybe_edge_case(
                rng, [[0, 1], [2], [1, 3], range(1, 9), [4095, 4096]], [1, 2, 3]
            )
            for attempt in attempts:
                status = _maybe_edge_case(
                    rng, [None, 500, 200], 200 if attempt == attempts[-1] else 429
                )
                body = _maybe_edge_case(
                    rng, [None, "", '<p>"\\\t\x01é🜚</p>'], bodies[endpoint]
                )
                fetched_at_ms += rng.choice([1_099, 1_100, 2_100, 20_000])
                latency = _maybe_edge_case(
                    rng, [None, 0, 5_000], rng.choice([100, 100, 101, 250])
                )
                rows.append(
                    (
                        cycle,
                        cycle % 3,
                        endpoint,
                        attempt,
                        status,
                        fetched_at_ms,
                        latency,
                        body,
                    )
                )
    return [*rows, *rng.choices(rows, k=60)]


def _generate_price_archive(rng: Random) -> list[tuple]:
    edge_case_prices = [
        None,
        float("nan"),
        float("inf"),
        0.99,
        1.0,
        2**31 - 0.5,
        float(2**31),
    ]
    return [
        (
            _maybe_edge_case(rng, [None, "Price"], "price"),
            _maybe_edge_case(
                rng, [None, -1, LONG_MAX], epoch_millis(_random_timestamp(rng))
            ),
            _maybe_edge_case(rng, edge_case_prices, rng.uniform(40_000, 40_050)),
        )
        for _ in range(200)
    ]


def _generate_retail_tables(rng: Random) -> dict[str, list[tuple]]:
    def inject_nulls(key: int, *values) -> tuple:
        return (key, *(_maybe_edge_case(rng, [None], value) for value in values))

    def random_date() -> datetime:
        return datetime(1997, 1, 1) + timedelta(days=rng.randrange(1_100))

    def make_line_item() -> tuple:
        keys = rng.randrange(33), rng.randrange(6), rng.randrange(6), 1
        amounts = float(rng.randrange(50)), rng.uniform(1, 900), 0.06, 0.02
        return inject_nulls(
            *keys, *amounts, rng.choice("ANR"), rng.choice("FO"), random_date()
        )

    def random_nation_key() -> int:
        return rng.choice([3, 8, 20, 99])

    def make_order(key: int) -> tuple:
        return inject_nulls(
            key, rng.randrange(10), "F", 1.0 + key, random_date(), "2-HIGH"
        )

    region_by_nation = {3: 0, 8: 1, 20: 7, 1: 2, 4: 2, 6: 0}
    return {
        "region": [(0, "AMERICA"), (1, "ASIA"), (2, "EUROPE")],
        "nation": [
            (key, f"NATION_{key}", region) for key, region in region_by_nation.items()
        ],
        "customer": [
            inject_nulls(key, f"c{key}", random_nation_key(), 9.0 * key, "BUILDING")
            for key in range(9)
        ],
        "supplier": [
            inject_nulls(key, f"s{key}", random_nation_key(), key - 1.0)
            for key in range(5)
        ],
        "part": [
            inject_nulls(key, "red bolt", "Brand#23", "ECONOMY", 3, 9.5)
            for key in range(5)
        ],
        "orders": [make_order(key) for key in range(30)],
        "lineitem": [make_line_item() for _ in range(150)] * 2,
    }


def _generate_benchmark_tables(rng: Random) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with values at or near the benchmark queries' filter bounds."""

    def choice_or_null(*values):
        return None if rng.random() < 0.04 else rng.choice(values)

    def random_amount(*values: float) -> float | None:
        return (
            rng.choice([float("nan"), float("inf")])
            if rng.random() < 0.02
            else choice_or_null(*values)
        )

    def random_date() -> datetime | None:
        months = [
            (1993, 7),
            (1993, 10),
            (1994, 1),
            (1995, 1),
            (1995, 9),
            (1996, 1),
            (1996, 4),
        ]
        month_starts = [datetime(*month, 1) for month in months]
        bounds = [
            *month_starts,
            datetime(1995, 3, 15),
            datetime(1996, 12, 31),
            datetime(1998, 9, 2),
        ]
        return choice_or_null(
            *(
                bound + timedelta(days=offset)
                for bound in bounds
                for offset in (-1, 0, 1)
            )
        )

    def make_party(key: int, comment: str) -> tuple:
        name_and_address = choice_or_null("b", "B", "é"), choice_or_null(
            "here", " there"
        )
        nation_and_phone = choice_or_null(1, 3, 4, 6, 8, 8, 99), choice_or_null(
            "13-1", "31-2", "14-3"
        )
        return (
            key,
            *name_and_address,
            *nation_and_phone,
            random_amount(-1.0, 0.0, 0.1, 0.2, 0.3),
            choice_or_null("", "fine", comment),
        )

    def make_part(key: int) -> tuple:
        name, brand = choice_or_null("forest green", "red"), choice_or_null(
            "Brand#12", "Brand#23", "Brand#45"
        )
        part_type = choice_or_null(
            "ECONOMY ANODIZED STEEL", "PROMO BRASS", "MEDIUM POLISHED BRASS"
        )
        return (
            key,
            name,
            choice_or_null("m"),
            brand,
            part_type,
            choice_or_null(3, 9, 15),
            choice_or_null("MED BOX", "SM BOX"),
            1.0,
        )

    def make_order(key: int) -> tuple:
        details = (
            choice_or_null("1-URGENT", "2-HIGH", "5-LOW"),
            choice_or_null(0),
            choice_or_null("", "special\nrequests"),
        )
        return (
            key,
            choice_or_null(*range(40)),
            choice_or_null("F", "O"),
            random_amount(5.0, 7.5),
            random_date(),
            *details,
        )

    def make_line_item() -> tuple:
        keys = (
            rng.randrange(rng.choice([4, 700, 700])),
            choice_or_null(*range(26)),
            choice_or_null(*range(21)),
            1,
        )
        pricing = (
            random_amount(0.0, 0.1, 19.99),
            random_amount(0.04, 0.05, 0.07, 1.0),
            random_amount(0.0, 0.03),
        )
        flags = choice_or_null("R", "r"), choice_or_null("F", "O")
        shipping = choice_or_null("DELIVER IN PERSON"), choice_or_null("AIR", "MAIL")
        return (
            *keys,
            random_amount(1.0, 11.0, 24.0),
            *pricing,
            *flags,
            random_date(),
            random_date(),
            random_date(),
            *shipping,
        )

    partsupp_keys = [(p, s) for p in range(25) for s in range(20) if rng.random() < 0.7]
    line_items = [make_line_item() for _ in range(3_000)]
    return {
        "wholesale_part": [make_part(key) for key in range(25)],
        "wholesale_supplier": [
            make_party(key, "Customer: Complaints") for key in range(20)
        ],
        "wholesale_customer": [
            (*make_party(key, "c"), choice_or_null("BUILDING", "other"))
            for key in range(70)
        ],
        "wholesale_partsupp": [
            (*pair, choice_or_null(0, 12, INT_MAX), random_amount(0.1, 0.7))
            for pair in partsupp_keys
        ],
        "wholesale_orders": [make_order(key) for key in range(690)],
        "wholesale_lineitem": line_items + line_items[:200],
    }
