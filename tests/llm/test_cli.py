"""Test every CLI subcommand, chaining each output into the next command. All text is synthetic."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import generate_text
from tidemark.llm import cli, queries


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a helper that runs a subcommand on a table and returns its output directory."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command: str, input_path: Path, *options) -> Path:
        cli.main([command, *map(str, (input_path, tmp_path / command, *options))])
        return tmp_path / command

    return run_command


def write_input(path: Path, **columns) -> Path:
    pq.write_table(pa.table(columns), path)
    return path


def column(path: Path, name: str, order_by: str = "doc_id") -> list:
    return pq.read_table(path).sort_by(order_by)[name].to_pylist()


def test_cleaning_commands_can_be_chained(run, tmp_path):
    text_a, text_b, text_c, text_d, text_e, passage = (
        generate_text(Random(seed), 100) for seed in range(6)
    )
    texts = ["too short", f"{text_a} a@example.org\nmenu", f"{text_b}\nmenu"]
    texts += [f"{text_c}:{passage}", f"{text_d};{passage}", text_e, text_e.capitalize()]
    docs_path = write_input(tmp_path / "docs", doc_id=range(len(texts)), text=texts)
    for command in (
        "filter",
        "dedup-documents",
        "dedup-lines",
        "dedup-substrings",
        "redact",
    ):
        docs_path = run(command, docs_path)
    assert column(docs_path, "text") == [
        f"{text_a} [EMAIL]\nmenu",
        text_b,
        f"{text_c}:",
        f"{text_d};",
        text_e,
    ]
    with pytest.raises(SystemExit, match="exists already"):
        run("redact", docs_path)


def test_mix_train_score_and_pack(run, tmp_path):
    alphabets = ["abcdef", "uvwxyz"] * 10
    texts = [
        generate_text(Random(seed), 40, alphabet)
        for seed, alphabet in enumerate(alphabets)
    ]
    docs_path = write_input(tmp_path / "docs", doc_id=range(20), text=texts)
    labels_path = write_input(tmp_path / "labels", doc_id=range(20), domain=alphabets)
    with pytest.raises(SystemExit, match="misspelt"):
        run("mix", docs_path, "--labels", labels_path, "--weight", "misspelt=1")
    mixed_path = run("mix", docs_path, "--labels", labels_path, "--weight", "abcdef=1")
    sampled_ids = column(mixed_path, "doc_id")
    assert set(sampled_ids) == set(range(0, 20, 2))

    scores = column(
        run("score", docs_path, "--model", run("train", mixed_path)), "score"
    )
    assert min(scores[::2]) > max(scores[1::2])
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    packed_path = run("pack", mixed_path, "--tokenizer", tokenizer_path, "--end-id", 2)
    assert sorted(sum(column(packed_path, "doc_ids", "sequence_id"), [])) == sampled_ids


def test_search_uses_saved_index(run, tmp_path):
    vectors_path = write_input(
        tmp_path / "vectors", vec_id=[1, 2, 3], embedding=[[1.0], [2.0], [-1.0]]
    )
    results_path = run(
        "search", vectors_path, "--index", run("index", vectors_path), "--top", 1
    )
    assert column(results_path, "vec_id", "query_id") == [2, 1, 1]


def test_chat_renders_conversation(run, tmp_path):
    turns_path = write_input(
        tmp_path / "turns", conv_id=[1], turn=[0], role=["user"], text=["hi"]
    )
    assert column(run("chat", turns_path), "n_inserted", "conv_id") == [1]
