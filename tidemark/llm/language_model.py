"""Score documents with a GRU language model trained on the corpus itself.

Each text is tokenised into ASCII-lowercased words followed by an end token. The network predicts
symbols: the end token, one symbol for each of the most frequent words, and suffix hash buckets for
all other words. A bucket's probability is divided among its words by add-one smoothed counts, so
every corpus word has its own probability and unknown words are treated as having a count of zero.

- Word counts are exact and stay distributed. Tasks receive a lookup table of common words, capped
  in size and word length. Each document's remaining words are joined to the counts table.
- Training runs for one epoch, split into a few phases. In each phase all tasks start from the same
  parameters and train on their own partition, and the results are averaged by token count.
- Scoring carries the hidden state through the entire document.

Null text is treated as empty and has only the end token. Duplicate rows and rows with null ids are
all counted and preserved. With no training rows, all symbols are equally likely. Empty input
produces empty output. Counts are independent of partitioning, but the trained network is not.
"""

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.batches import (
    Batches,
    get_bytes_and_offsets,
    slice_by_size,
    sum_over_partitions,
)
from tidemark.llm.corpus import checkpoint, uniform_hash
from tidemark.llm.gru import END, Network, Trainer

MAX_COMMON_WORD_LENGTH = 48

_SLICE_BYTES = 4 * 2**20
_SUFFIX_BYTES = 3
_MODEL_SCHEMA = """totals array<long>, words array<string>, counts array<long>, predicted int,
    buckets int, frequencies array<double>, units int, parameters array<float>"""


class TrainingConfig(NamedTuple):
    """Model and training hyperparameters.

    ``phases`` holds cumulative fractions of the documents. Early phases are short because parameter
    averaging works poorly until the replicas have learned similar features.
    """

    units: int = 16
    predicted_words: int = 2_047
    ending_buckets: int = 1_024
    common_words: int = 2**17
    phases: tuple[float, ...] = (0.04, 0.25, 1.0)
    trainer: Trainer = Trainer()
    seed: int = 0


class _EncodedBatch(NamedTuple):
    """Concatenated symbols for a batch of texts, with each text's totals and rare words."""

    symbols: np.ndarray
    n_tokens: np.ndarray
    log_common_counts: np.ndarray
    rare_words: pa.Array


class Vocabulary(NamedTuple):
    """Common words by descending count. The first ``predicted`` words each get their own symbol."""

    words: pa.Array
    counts: np.ndarray
    predicted: int
    buckets: int

    @property
    def size(self) -> int:
        return 1 + self.predicted + self.buckets

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and frequency rank. Rare words get rank ``len(self.words)``."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = get_bytes_and_offsets(words)
        suffixes = np.zeros(len(words), np.uint32)
        for i in range(1, _SUFFIX_BYTES + 1):
            suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        buckets = (suffixes * np.uint32(0x9E3779B1) >> 16) % self.buckets
        symbols = 1 + np.where(ranks < self.predicted, ranks, self.predicted + buckets)
        return symbols.astype(np.min_scalar_type(-self.size)), ranks

    def encode(self, texts: pa.Array) -> _EncodedBatch:
        words, offsets = _tokenise(texts)
        symbols, ranks = self.look_up(words)
        is_rare = ranks == len(self.words)
        log_counts = np.log(np.append(self.counts, 0) + 1.0)[ranks]
        return _EncodedBatch(
            np.insert(symbols, offsets[1:], END),
            np.diff(offsets) + 1,
            _sum_segments(np.insert(log_counts, offsets[1:], 0), np.diff(offsets) + 1),
            pa.ListArray.from_arrays(
                _remap_offsets(offsets, is_rare), words.filter(is_rare)
            ),
        )

    def encode_in_slices(self, texts: pa.Array) -> Iterator[_EncodedBatch]:
        return (self.encode(texts[rows]) for rows in slice_by_size(texts, _SLICE_BYTES))


class LanguageModel(NamedTuple):
    """A trained model and its corpus statistics.

    ``counts`` has one row per ``word``. ``tokens`` and ``types`` include the end token, which
    occurs once per document.
    """

    counts: DataFrame
    documents: int
    tokens: int
    types: int
    vocabulary: Vocabulary
    network: Network
    parameters: np.ndarray


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Compute word counts and train the network on all documents."""
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    counts_df = checkpoint(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_docs = docs.count()

    short_words_df = counts_df.where(octet_length("word") <= MAX_COMMON_WORD_LENGTH)
    common_words = _get_most_frequent_words(short_words_df, config.common_words)
    n_predicted = min(config.predicted_words, len(common_words))
    words = common_words["word"].combine_chunks()
    word_counts = common_words["count"].to_numpy()
    vocabulary = Vocabulary(words, word_counts, n_predicted, config.ending_buckets)

    token_counts, type_counts = _compute_symbol_totals(counts_df, vocabulary)
    token_counts[END], type_counts[END] = n_docs, min(n_docs, 1)
    pseudocounts = np.maximum(
        type_counts + (np.arange(len(type_counts)) > n_predicted), 1
    )
    network = Network(token_counts + pseudocounts, config.units)

    parameters = network.initial_parameters(config.seed)
    doc_hash = uniform_hash("doc_id", lit(config.seed))
    for low, high in zip((0.0, *config.phases), config.phases):
        phase_df = texts_df.where((doc_hash >= low) & (doc_hash < high))
        parameters = _train_phase(
            phase_df, vocabulary, network, parameters, config.trainer
        )
    totals = n_docs, int(token_counts.sum()), int(type_counts.sum())
    return LanguageModel(counts_df, *totals, vocabulary, network, parameters)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each document.

    ``score`` comes from the model, and ``base_score`` from an add-one smoothed unigram baseline.
    """
    vocabulary = model.vocabulary
    network = model.network
    parameters = model.parameters

    def score_batches(batches: Batches) -> Batches:
        log_freqs = np.log(network.frequencies)
        for batch in filter(len, batches):
            parts = list(vocabulary.encode_in_slices(batch["text"]))
            symbols, n_tokens, log_common_counts, rare_words = zip(*parts)
            log_norms = [
                _sum_segments(log_freqs[part.symbols], part.n_tokens) for part in parts
            ]
            n_tokens = np.concatenate(n_tokens, dtype=np.int64)
            log_probs = network.log_likelihoods(
                parameters, np.concatenate(symbols), n_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "log_per_count": log_probs - np.concatenate(log_norms),
                    "log_common_counts": np.concatenate(log_common_counts),
                    "rare_words": pa.concat_arrays(rare_words),
                }
            )

    schema = """doc_id long, n_tokens long, log_per_count double, log_common_counts double,
        rare_words array<string>"""
    texts_df = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    scored_df = checkpoint(
        texts_df.mapInArrow(score_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_counts_df = (
        scored_df.select("row", explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log1p("count")).alias("log_rare_counts"))
    )
    joined_df = scored_df.withColumn(
        "n_common", col("n_tokens") - F.size("rare_words")
    ).join(rare_counts_df, "row", "left")
    log_counts = col("log_common_counts") + zeroifnull("log_rare_counts")
    log_counts += log(model.documents + 1)
    log_base_norm = col("n_tokens") * log(model.tokens + model.types + 1)
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare") - int(not model.documents)).alias(
            "n_known"
        ),
        ((log_counts - log_base_norm) / log(10)).alias("base_score"),
        ((log_counts + col("log_per_count")) / log(10)).alias("score"),
    )


def save(model: LanguageModel, path: str) -> None:
    """Write a model to a new directory as Parquet: a word counts table and a one-row model table."""
    vocabulary = model.vocabulary
    network = model.network
    fields = {
        "totals": [model.documents, model.tokens, model.types],
        **vocabulary._replace(words=vocabulary.words.to_pylist())._asdict(),
        "frequencies": network.frequencies,
        "units": network.units,
        "parameters": model.parameters,
    }
    table = pa.Table.from_pylist(
        [fields], to_arrow_schema(StructType.fromDDL(_MODEL_SCHEMA))
    )
    model.counts.write.parquet(f"{path}/counts")
    model.counts.sparkSession.createDataFrame(table).write.parquet(f"{path}/network")


def load(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save` for scoring other documents."""
    row = spark.read.schema(_MODEL_SCHEMA).parquet(f"{path}/network").first()
    words = pa.array(row.words, pa.string())
    return LanguageModel(
        spark.read.parquet(f"{path}/counts"),
        *row.totals,
        Vocabulary(words, np.array(row.counts, np.int64), row.predicted, row.buckets),
        Network(np.array(row.frequencies), row.units),
        np.array(row.parameters, np.float32),
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and each text's offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_word), _remap_offsets(
        tokens.offsets.to_numpy(), is_word
    )


def _remap_offsets(offsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.flatnonzero(mask), offsets).astype(np.int32)


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _count_words(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        texts = batch["text"]
        slices = slice_by_size(texts, _SLICE_BYTES)
        slice_counts = [pc.value_counts(_tokenise(texts[rows])[0]) for rows in slices]
        table = pa.Table.from_struct_array(pa.chunked_array(slice_counts))
        batch_counts = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield from batch_counts.rename_columns(["word", "count"]).to_batches()


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, using a cutoff from a histogram to avoid a full sort."""
    histogram_df = counts_df.groupBy("count").agg(count("*").alias("words"))
    bins = histogram_df.orderBy(desc("count")).take(limit)
    cutoff_index = np.searchsorted(np.cumsum([row.words for row in bins]), limit)
    min_count = bins[cutoff_index]["count"] if cutoff_index < len(bins) else 0
    frequent_df = counts_df.where(col("count") >= min_count)
    return frequent_df.orderBy(desc("count"), "word").limit(limit).toArrow()


def _compute_symbol_totals(counts_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return the token count and distinct word count for each symbol."""
    vocab_size = vocabulary.size

    def aggregate_partition(batches: Batches) -> np.ndarray:
        totals = np.zeros((2, vocab_size))
        for batch in batches:
            symbols, _ = vocabulary.look_up(batch["word"])
            totals[0] += np.bincount(symbols, batch["count"].to_numpy(), vocab_size)
            totals[1] += np.bincount(symbols, minlength=vocab_size)
        return totals.ravel()

    return sum_over_partitions(counts_df, aggregate_partition, 2 * vocab_size).reshape(
        2, vocab_size
    )


def _train_phase(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    network: Network,
    initial_params: np.ndarray,
    trainer: Trainer,
) -> np.ndarray:
    """Train one replica per partition and average the parameters, weighted by token count."""

    def train_partition(batches: Batches) -> np.ndarray:
        encoded = (
            vocabulary.encode_in_slices(batch["text"]) for batch in filter(len, batches)
        )
        streams = (
            np.concatenate([part.symbols for part in parts]) for parts in encoded
        )
        parameters, n_tokens = trainer.train(network, initial_params, streams)
        return np.append(parameters.astype(np.float64), 1) * n_tokens

    sums = sum_over_partitions(texts_df, train_partition, network.size + 1)
    return (
        (sums[:-1] / sums[-1]).astype(initial_params.dtype)
        if sums[-1]
        else initial_params
    )
