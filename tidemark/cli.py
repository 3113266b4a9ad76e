"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.feeds import FEEDS, FEES, PRICE
from tidemark.ingest.messages import parse_typed_rows
from tidemark.ingest.publish import publish
from tidemark.ingest.strict import BadMessageError, load_strictly
from tidemark.maintenance.compaction import compact, compact_in_place
from tidemark.maintenance.migration import migrate
from tidemark.maintenance.redrive import QuarantineRedrive
from tidemark.maintenance.repair import upsert_archive, insert_missing
from tidemark.maintenance.retention import FeeRetention
from tidemark.plans.adhoc import run_sql
from tidemark.queries import discover_queries
from tidemark.session import build_session
from tidemark.sources.datasets import read_with_schema
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import DAY_COLUMN, Table
from tidemark.sources.topics import Topic, open_topic
from tidemark.sources.versions import Layout, generate_commit_name
from tidemark.sources.warehouse import NAMESPACE, Warehouse
from tidemark.streaming import alerts, dedup, live_tables, priced_fees, sinks, uptime
from tidemark.streaming.consumer import commit_offsets, consume, offsets_table
from tidemark.streaming.end_to_end import ingest_responses
from tidemark.streaming.fanout import fanout
from tidemark.streaming.job import CHECKPOINT_INTERVAL, await_termination
from tidemark.streaming.publisher import publish_responses
from tidemark.streaming.takeover import take_over

LIVE_JOBS = {
    "alerts": alerts.fee_alerts,
    "blocks": live_tables.block_sightings,
    "candles": live_tables.price_candles,
    "dedup": dedup.first_copies,
    "lateness": live_tables.hourly_lateness,
    "latest": live_tables.latest_values,
    "priced-fees": priced_fees.priced_fees,
    "sessions": uptime.poller_sessions,
    "sliding-fees": live_tables.sliding_fees_of_topic,
}


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespace and the feed tables if they do not exist."""
    for table in _open_warehouse(spark, args).set_up().values():
        print(table.name, table.layout.table_format, table.versions.home.path)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish landed responses that are not yet in the topic, in batch or streaming mode."""
    if args.checkpoint:
        publish_responses(
            args.responses, _open_topic(spark, args), args.checkpoint, args.follow
        )
    elif args.follow:
        raise SystemExit("--follow needs a --checkpoint")
    else:
        publish(
            read_with_schema(spark, args.responses, "poll_responses"),
            _open_topic(spark, args),
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into the feed tables and the quarantine table."""
    topic = _open_topic(spark, args)
    if args.take_over:
        group, offsets_path = args.take_over
        records = take_over(
            topic,
            read_with_schema(spark, offsets_path, "group_offsets"),
            group,
            args.checkpoint,
        )
    else:
        records = topic.stream()
    job = fanout(
        records, _open_warehouse(spark, args), missing=args.missing, on_bad=args.on_bad
    )
    job.run(args.checkpoint, args.follow)


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into the feed tables as a consumer group that commits its offsets."""
    warehouse = _open_warehouse(spark, args)
    if args.offsets:
        commit_offsets(
            offsets_table(warehouse),
            read_with_schema(spark, args.offsets, "group_offsets"),
        )
    options = {
        "start": args.start,
        "client_options": dict(args.option),
        "follow": args.follow,
    }
    _write_or_show(
        consume(args.topic, warehouse, args.checkpoint, args.group, **options), args
    )


def _sink(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a single feed into its table."""
    feed = next(feed for feed in FEEDS if feed.tag == args.feed)
    records = _open_topic(spark, args).stream()
    warehouse = _open_warehouse(spark, args)
    job = sinks.append_feed(
        records, feed, warehouse, missing=args.missing, on_bad=args.on_bad
    )
    job.run(args.checkpoint, args.follow)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the topic's records to a data directory."""
    records = _open_topic(spark, args).stream()
    interval = CHECKPOINT_INTERVAL if args.follow else None
    await_termination(
        sinks.archive_topic(records, args.data, args.checkpoint, interval=interval)
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update one of the live tables from the topic."""
    job = LIVE_JOBS[args.job](
        _open_topic(spark, args).stream(), _open_warehouse(spark, args)
    )
    job.run(args.checkpoint, args.follow)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish landed responses and stream them into the feed tables."""
    responses = read_with_schema(spark, args.responses, "poll_responses")
    ingest_responses(
        responses, args.topic, _open_warehouse(spark, args), args.checkpoint
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Batch load the topic, stopping each partition at its first invalid message."""
    load_strictly(_open_topic(spark, args).read(), _open_warehouse(spark, args))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the topic and insert rows missing from the feed tables."""
    parsed_df = materialize(parse_typed_rows(_open_topic(spark, args).read()))
    insert_missing(
        parsed_df, _open_warehouse(spark, args).set_up(), generate_commit_name("replay")
    )


def _redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry quarantined messages with no valid timestamp and report on all quarantined messages."""
    redrive = QuarantineRedrive(_open_warehouse(spark, args))
    redrive.retry()
    _write_or_show(redrive.report(), args)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the feed tables from another namespace, using the target format and layout."""
    migrate(
        Warehouse(spark, args.warehouse, args.source).samples(),
        _open_warehouse(spark, args),
    )


def _repair_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update and backfill the price table from the price archive."""
    warehouse = _open_warehouse(spark, args)
    archive = read_with_schema(spark, args.archive, "price_archive")
    price_table = warehouse.feed_table(PRICE)
    upsert_archive(archive, price_table, warehouse)
    _print_superseded(price_table)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in feed tables. Unpartitioned tables get a day-partitioned copy."""
    warehouse = _open_warehouse(spark, args)
    for feed, table in warehouse.set_up().items():
        if table.layout.partition:
            _print_superseded(compact_in_place(table))
        else:
            _print_superseded(compact(table.read(), feed, warehouse))


def _retain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up fee samples older than the cutoff into hourly summaries."""
    warehouse = _open_warehouse(spark, args)
    fee_table = warehouse.feed_table(FEES)
    FeeRetention(fee_table, warehouse).enforce(args.cutoff)
    _print_superseded(fee_table)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    tables = _open_warehouse(spark, args).tables()
    parameters = {name: _typed(value) for name, value in args.param}
    _write_or_show(run_sql(spark, args.text, tables, parameters), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    layout = Layout(args.format, None if args.flat else DAY_COLUMN)
    return Warehouse(spark, args.warehouse, args.namespace, layout=layout)


def _open_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return open_topic(spark, args.topic, dict(args.option))


def _print_superseded(table: Table) -> None:
    for folder in table.superseded():
        print("no longer used:", folder.path)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _typed(text: str) -> object:
    """Parse ``text`` as JSON (e.g. 40, 1.5 or true), falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text


KEY_VALUE_ARG_OPTIONS = {
    "action": "append",
    "default": [],
    "type": _parse_key_value,
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "folder under which the tables lie"},
    "--namespace": {
        "default": NAMESPACE,
        "help": "catalog namespace (default: %(default)s)",
    },
    "--topic": {"required": True, "help": "a folder, or kafka://HOST:PORT[/NAME]"},
    "--checkpoint": {
        "required": True,
        "help": "folder that holds this stream's progress",
    },
    "--responses": {
        "required": True,
        "help": "Parquet path of the landed HTTP responses",
    },
    "--archive": {"required": True, "help": "Parquet path of the price archive"},
    "--data": {
        "required": True,
        "help": "folder of NAME.parquet datasets, or NAMESPACE.db",
    },
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "UTC time, ISO 8601",
    },
    "--follow": {
        "action": "store_true",
        "help": f"go on with a batch every {CHECKPOINT_INTERVAL}",
    },
    "--option": {
        **KEY_VALUE_ARG_OPTIONS,
        "help": "an option for the topic's connector, passed on as it is",
    },
    "--group": {"required": True, "help": "name of the consumer group"},
    "--start": {
        "choices": ["earliest", "latest"],
        "default": "latest",
        "help": "if no offset",
    },
    "--offsets": {"help": "Parquet path of group offsets to take in first"},
    "--take-over": {
        "nargs": 2,
        "metavar": ("GROUP", "OFFSETS"),
        "help": "on the first start, continue from this group's offsets in this Parquet path",
    },
    "--missing": {
        "choices": ["zero", "null"],
        "default": "zero",
        "help": "for unreadable values",
    },
    "--on-bad": {"choices": ["quarantine", "fail"], "default": "quarantine"},
    "--format": {
        "default": "parquet",
        "help": "of new feed tables, such as orc or iceberg",
    },
    "--flat": {
        "action": "store_true",
        "help": "do not partition new feed tables by day",
    },
    "--param": {**KEY_VALUE_ARG_OPTIONS, "help": "value of :NAME in the query"},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {"type": int, "default": 20, "help": "rows to print otherwise"},
    "feed": {"choices": [feed.tag for feed in FEEDS]},
    "job": {"choices": list(LIVE_JOBS)},
    "source": {"help": "namespace that holds the rows now"},
    "text": {"help": "Spark SQL"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
}
_WAREHOUSE_ARGS = ("--warehouse", "--namespace", "--format", "--flat")
_TOPIC_ARGS = ("--topic", "--option")
_STREAM_ARGS = (*_TOPIC_ARGS, "--checkpoint", "--follow")
_OUTPUT_ARGS = ("--output", "--show")

# A trailing "?" makes an argument optional for that command.
_COMMANDS = {
    "setup": (_setup, _WAREHOUSE_ARGS),
    "publish": (_publish, ("--responses", *_TOPIC_ARGS, "--checkpoint?", "--follow")),
    "consume": (
        _consume,
        (
            *_STREAM_ARGS,
            *_WAREHOUSE_ARGS,
            "--group",
            "--start",
            "--offsets",
            *_OUTPUT_ARGS,
        ),
    ),
    "stream": (
        _stream,
        (*_STREAM_ARGS, *_WAREHOUSE_ARGS, "--take-over", "--missing", "--on-bad"),
    ),
    "sink": (_sink, ("feed", *_STREAM_ARGS, *_WAREHOUSE_ARGS, "--missing", "--on-bad")),
    "land": (_land, (*_STREAM_ARGS, "--data")),
    "live": (_live, ("job", *_STREAM_ARGS, *_WAREHOUSE_ARGS)),
    "ingest": (_ingest, ("--responses", "--topic", "--checkpoint", *_WAREHOUSE_ARGS)),
    "load": (_load, (*_TOPIC_ARGS, *_WAREHOUSE_ARGS)),
    "replay": (_replay, (*_TOPIC_ARGS, *_WAREHOUSE_ARGS)),
    "redrive": (_redrive, (*_WAREHOUSE_ARGS, *_OUTPUT_ARGS)),
    "migrate": (_migrate, ("source", *_WAREHOUSE_ARGS)),
    "repair-prices": (_repair_prices, ("--archive", *_WAREHOUSE_ARGS)),
    "compact": (_compact, _WAREHOUSE_ARGS),
    "retain": (_retain, ("--cutoff", *_WAREHOUSE_ARGS)),
    "sql": (_sql, ("text", *_WAREHOUSE_ARGS, "--param", *_OUTPUT_ARGS)),
    "query": (_query, ("name", "--data", *_OUTPUT_ARGS)),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Ingest and analyse coin feeds."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--conf", **KEY_VALUE_ARG_OPTIONS, help="a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            flag, is_optional, _ = argument.partition("?")
            overrides = {"required": False} if is_optional else {}
            subparser.add_argument(flag, **_ARGUMENTS[flag] | overrides)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.run(build_session(args.master, dict(args.conf)), args)
    except BadMessageError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
