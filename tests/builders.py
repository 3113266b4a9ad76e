"""Helpers for building test rows."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import epoch_millis
from tidemark.sources.datasets import SCHEMAS

START = datetime(2024, 3, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float = 0, **kwargs) -> datetime:
    return START + timedelta(minutes=minutes, **kwargs)


def to_hour_key(time: datetime) -> int:
    return time.year * 1_000_000 + time.month * 10_000 + time.day * 100 + time.hour


def sample(tag: str, time: datetime, *values) -> tuple:
    """Build a feed table row."""
    return (tag, time, to_hour_key(time), *values)


def make_fee_sample(time: datetime, fastest: int | None) -> tuple:
    return sample("fees", time, fastest, 4, 3, 2, 1)


def block_hash(number: int) -> str:
    return f"{number:064x}"


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_message(tag, time: datetime, payload) -> str:
    return compact(
        {"source": tag, "timestamp": epoch_millis(time), "data": compact(payload)}
    )


def price_message(time: datetime, usd) -> str:
    return make_message("price", time, {"bitcoin": {"usd": usd}})


def fee_message(time: datetime, fastest) -> str:
    default_fees = {"halfHourFee": 4, "hourFee": 3, "economyFee": 2, "minimumFee": 1}
    return make_message("fees", time, {"fastestFee": fastest, **default_fees})


def make_record(
    record_id: int,
    message: str | None,
    time: datetime = START,
    poller: int = 1,
    partition: int = 0,
) -> tuple:
    """Build a topic record that uses ``record_id`` as both its id and its offset."""
    return (record_id, partition, record_id, time, poller, None, message)


def records(messages: Iterable[str | None]) -> list[tuple]:
    return [
        make_record(record_id, message) for record_id, message in enumerate(messages)
    ]


def make_arrow_table(dataset: str, rows: Sequence[tuple]) -> pa.Table:
    schema = SCHEMAS[dataset]
    if isinstance(schema, str):
        columns = [column.split() for column in schema.split(",")]
    else:
        columns = [(field.name, field.dataType.simpleString()) for field in schema]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(columns)
        }
    )


def make_dataframe(
    spark: SparkSession, dataset: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(dataset, rows), SCHEMAS[dataset])


def write_parquet_file(path: Path, dataset: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(dataset, rows), path)
