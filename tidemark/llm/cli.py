"""Command-line interface. Each subcommand reads a Parquet table and writes to a new directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.cli import KEY_VALUE_ARG_OPTIONS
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
from tidemark.session import build_session
from tidemark.sources.files import Folder

_UNITS = {"words": lines.words, "characters": lines.characters}


def _filter(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality.filter_by_quality(docs, quality.fit_cascade(docs))


def _dedup_lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop lines that are exact or near duplicates of an earlier line."""
    return lines.drop_duplicate_lines(
        docs, _UNITS[args.units], args.min_units, args.max_edits
    )


def _dedup_substrings(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove long duplicate substrings."""
    return substrings.deduplicate_substrings(docs, args.min_length)


def _dedup_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _redact(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace PII and secrets with placeholder tags."""
    return pii.redact(docs)


def _train(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a language model on the documents."""
    language_model.save(language_model.train(docs), args.output)


def _score(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Compute each document's log probability under a trained model."""
    return language_model.score(
        docs, language_model.load(docs.sparkSession, args.model)
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Sample the documents to match target domain weights."""
    classifier = domains.fit_classifier(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    weights = {domain: float(weight) for domain, weight in args.weight}
    if unknown := sorted(weights.keys() - set(classifier.domains)):
        raise SystemExit(f"no labelled example has the domain {', '.join(unknown)}")
    mixture = mixing.MixtureConfig(weights, size=args.size, max_rate=args.max_rate)
    return mixing.mix(docs, classifier, mixture)


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    chunks = packing.tokenize_and_chunk(
        docs, args.tokenizer, args.end_id, args.capacity
    )
    return packing.assemble_sequences(packing.pack(chunks, args.capacity))


def _chat(turns: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Repair the roles of conversations and render them as ChatML."""
    return chat.format_conversations(turns)


def _index(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Build a vector search index."""
    return search.build_index(vectors)


def _search(queries: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Search an index for each query vector's top matches by inner product."""
    return search.search(
        queries.sparkSession.read.parquet(args.index), queries, args.top
    )


_ARGUMENTS = {
    "--units": {"choices": _UNITS, "default": "words", "help": "what one edit changes"},
    "--min-units": {
        "type": int,
        "default": lines.MIN_UNITS,
        "help": "to match a line by units",
    },
    "--max-edits": {"type": int, "default": lines.MAX_EDITS},
    "--min-length": {"type": int, "default": substrings.MIN_LENGTH, "help": "in bytes"},
    "--shingle-words": {"type": int, "default": simhash.SHINGLE_WORDS},
    "--max-distance": {
        "type": int,
        "default": simhash.MAX_HAMMING_DISTANCE,
        "help": "in bits",
    },
    "--model": {"required": True, "help": "the output of train"},
    "--labels": {"required": True, "help": "a Parquet table of doc_id and domain"},
    "--weight": {
        **KEY_VALUE_ARG_OPTIONS,
        "required": True,
        "help": "of a domain; the others have none",
    },
    "--size": {
        "type": float,
        "default": 1.0,
        "help": "tokens, as a multiple of the input's",
    },
    "--max-rate": {
        "type": float,
        "default": 4.0,
        "help": "how often a document may be taken",
    },
    "--tokenizer": {
        "required": True,
        "help": "a local JSON file of the tokenizers library",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the token that ends each document",
    },
    "--capacity": {
        "type": int,
        "default": packing.MAX_SEQUENCE_LENGTH,
        "help": "tokens per sequence",
    },
    "--index": {"required": True, "help": "the output of index"},
    "--top": {"type": int, "default": 10, "help": "results per query"},
}

_COMMANDS = {
    "filter": (_filter, ()),
    "dedup-lines": (_dedup_lines, ("--units", "--min-units", "--max-edits")),
    "dedup-substrings": (_dedup_substrings, ("--min-length",)),
    "dedup-documents": (_dedup_documents, ("--shingle-words", "--max-distance")),
    "redact": (_redact, ()),
    "train": (_train, ()),
    "score": (_score, ("--model",)),
    "mix": (_mix, ("--labels", "--weight", "--size", "--max-rate")),
    "pack": (_pack, ("--tokenizer", "--end-id", "--capacity")),
    "chat": (_chat, ()),
    "index": (_index, ()),
    "search": (_search, ("--index", "--top")),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark.llm", description="Prepare training data."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--conf", **KEY_VALUE_ARG_OPTIONS, help="a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for flag in flags:
            subparser.add_argument(flag, **_ARGUMENTS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    if Folder(spark, args.output).exists():
        raise SystemExit(f"{args.output} exists already")
    result = args.run(ensure_min_parallelism(spark.read.parquet(args.input)), args)
    if result is not None:
        result.write.parquet(args.output)
