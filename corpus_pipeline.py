"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the document schema. ``sf_dir`` is the directory of the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidemark.llm import lines, mixing, packing, quality, queries, simhash
from tidemark.llm.corpus import checkpoint
from tidemark.operators.layout import ensure_min_parallelism

# Disable upsampling, since the corpus has just been deduplicated. The mixture is as large as its
# scarcest domain allows, so documents are dropped only to balance the domains.
MIXTURE = queries.MIXTURE._replace(size=None, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(
        ensure_min_parallelism(docs), quality.fit_cascade(docs)
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate lines and any documents this empties. Recompute ``n_chars`` if present."""
    deduped_df = lines.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash cluster. Blank documents form one cluster."""
    return simhash.drop_near_duplicates(ensure_min_parallelism(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target domain weights. Documents with no words are dropped."""
    return mixing.mix(
        ensure_min_parallelism(docs),
        queries.train_domain_classifier(spark, sf_dir),
        MIXTURE,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence position and token ids. Null text becomes EOS."""
    packed_df = packing.pack(queries.build_token_chunks(ensure_min_parallelism(docs)))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, checkpointing each result to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
