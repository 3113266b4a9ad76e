"""Named queries: each applies one operator, with production parameters, to a whole table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from tidemark.llm import (
    chat,
    domains,
    language_model,
    lines,
    mixing,
    packing,
    pii,
    quality,
    search,
    simhash,
    substrings,
)
from tidemark.operators.layout import ensure_min_parallelism
from tidemark.sources.datasets import dataset_path

COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
FOLDS, HELD_OUT_FOLD = 7, 2
PASSAGE_WORDS = 51
QUERY_EVERY, NEIGHBOURS = 100, 10
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2

# Give English three times the weight of each other language, and exclude junk.
JUNK_DOMAIN = "junk"
MIXTURE = mixing.MixtureConfig({"en": 3.0, JUNK_DOMAIN: 0.0}, other_weight=1.0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions for CPU-bound work."""
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def train_domain_classifier(
    spark: SparkSession, data_dir: str
) -> domains.DomainClassifier:
    """Train on labelled documents, using the language as the domain, or junk if quality is 0."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    domain = when(col("quality") == 0, JUNK_DOMAIN).when(
        col("quality") == 1, col("lang")
    )
    labelled = labels.join(docs.select("doc_id", "lang"), "doc_id")
    return domains.fit_classifier(docs, labelled.withColumn("domain", domain))


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and chunk documents. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    chunks = packing.tokenize_and_chunk(docs, directory / TOKENIZER_FILE, END_ID)
    return chunks.select(*chunks.columns[:-1], crc32("ids").alias("ids_crc32"), "ids")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost role repair, and report the edits."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained with one fold held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = language_model.train(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return language_model.score(read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is short or repetitive, and whether it passes."""
    cascade = quality.fit_cascade(read_table(spark, data_dir, "documents"))
    too_short = col("n_words") < quality.MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    return quality.audit(read_documents(spark, data_dir), cascade).select(
        "doc_id",
        *quality.METRICS,
        (too_short | repetitive).alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line or differ from one by a single word."""
    return lines.deduplicate_lines(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate substrings of 400+ bytes and hash the remaining content.

    The last two columns measure duplicate passages of over 50 words, whether removed or not.
    """
    docs = read_documents(spark, data_dir)
    sizes = transform("passages", lambda span: span.end - span.start)
    return substrings.remove_repeated_bytes(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_passages"),
        aggregate(sizes, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_passage_bytes"
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest for the common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 10 inner-product neighbours of every 100th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return search.search(search.build_index(vectors), queries, NEIGHBOURS)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for the target domain mixture, preserving corpus size."""
    classifier = train_domain_classifier(spark, data_dir)
    return mixing.build_sampling_plan(
        read_documents(spark, data_dir), classifier, MIXTURE
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack chunks into 1,024-token sequences and return each chunk's position and checksum."""
    return packing.pack(build_token_chunks(read_documents(spark, data_dir)).drop("ids"))
