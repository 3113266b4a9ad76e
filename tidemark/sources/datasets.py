"""Loaders for datasets stored in a data directory as ``NAME.parquet`` (a file or a directory).

Explicit schemas avoid a schema inference job and protect reads from schema drift.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.feeds import BLOCKTIP, FEES, PRICE, Feed
from tidemark.operators.layout import ensure_min_parallelism
from tidemark.sources.files import Folder
from tidemark.sources.versions import VersionStore

SAMPLE_DATASETS = {PRICE: "price_samples", BLOCKTIP: "tip_samples", FEES: "fee_samples"}

SCHEMAS = {
    **{name: feed.schema for feed, name in SAMPLE_DATASETS.items()},
    "topic_records": """
        record_id bigint, partition_id bigint, log_offset bigint, append_time timestamp_ntz,
        poller_id bigint, msg_key string, msg_value string""",
    "group_offsets": "group_name string, partition_id bigint, next_offset bigint",
    "poll_responses": """
        cycle_id bigint, poller_id bigint, endpoint string, attempt int, status int,
        fetched_ms bigint, latency_ms int, body string""",
    "price_archive": "source string, timestamp_ms bigint, bitcoin_usd double",
    "delimited_lines": "line_id bigint, line_text string",
    "fee_band_ranges": "band_id bigint, band_name string, low_fee int, high_fee int",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "wholesale_part": """
        p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, p_size int,
        p_container string, p_retailprice double""",
    "wholesale_supplier": """
        s_suppkey bigint, s_name string, s_address string, s_nationkey bigint, s_phone string,
        s_acctbal double, s_comment string""",
    "wholesale_customer": """
        c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string,
        c_acctbal double, c_comment string, c_mktsegment string""",
    "wholesale_partsupp": """
        ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost double""",
    "wholesale_orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string, o_shippriority int, o_comment string""",
    "wholesale_lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz,
        l_commitdate timestamp_ntz, l_receiptdate timestamp_ntz, l_shipinstruct string,
        l_shipmode string""",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of the dataset ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(str(path))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a dataset. In a warehouse ``NAMESPACE.db`` directory, samples come from feed tables."""
    folder = Folder(spark, data_dir)
    feed_tables = {dataset: feed.table for feed, dataset in SAMPLE_DATASETS.items()}
    if name in feed_tables and folder.name.endswith(".db"):
        return VersionStore(folder / feed_tables[name]).read(SCHEMAS[name])
    return read_with_schema(spark, dataset_path(data_dir, name), name)


def load_samples(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Load the stored samples for each feed, in the order price, tip, fees."""
    return {feed: load(spark, data_dir, name) for feed, name in SAMPLE_DATASETS.items()}


def load_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed topic records with enough partitions for CPU-bound parsing."""
    return ensure_min_parallelism(load(spark, data_dir, "topic_records"))
