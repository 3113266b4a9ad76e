"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from random import Random

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
    words_of,
)
from tests.query_plans import NO_BROADCAST_CONF, get_plan
from tidemark.llm import lines
from tidemark.session import temporary_settings


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(rows, tokenize, min_units, max_edits=1):
    seen = []
    for doc_id, text in sorted(rows):
        retained_lines, exact_count, near_count = [], 0, 0
        for line in text.split("\n"):
            tokens = tokenize(line)
            candidates = [
                other for other in seen if min(len(tokens), len(other)) >= min_units
            ]
            if not words_of(line):
                retained_lines.append(line)
            elif tokens in seen:
                exact_count += 1
            else:
                is_near_duplicate = any(
                    edit_distance(tokens, other) <= max_edits for other in candidates
                )
                near_count += is_near_duplicate
                retained_lines += [] if is_near_duplicate else [line]
                seen.append(tokens)
        yield doc_id, "\n".join(retained_lines), text.count(
            "\n"
        ) + 1, exact_count, near_count


@pytest.mark.parametrize(
    ("units", "model", "gaps"),
    [(lines.words, words_of, [" ", "  ", "\t"]), (lines.characters, list, [""])],
)
def test_matches_brute_force_on_highly_similar_lines(spark, units, model, gaps):
    rng = Random(4)

    def random_line() -> str:
        return rng.choice(gaps).join(rng.choices("ab😀", k=rng.randint(0, 8)))

    rows = [(3 * n - 20, "\n".join(random_line() for _ in range(8))) for n in range(40)]
    expected = list(brute_force_line_dedup(rows, model, min_units=3))
    assert min(sum(row[column] for row in expected) for column in (3, 4)) > 40
    assert_same_rows(
        lines.deduplicate_lines(documents(spark, rows), units, 3), expected
    )


@pytest.mark.parametrize("max_edits", [2, 3])
def test_matches_brute_force_with_larger_max_edits(spark, max_edits):
    rng = Random(max_edits)

    def apply_random_edits(tokens: list[str]) -> str:
        tokens = list(tokens)
        for _ in range(rng.randint(0, max_edits + 1)):
            pos = rng.randint(0, len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcdef", k=rng.randint(0, 1)
            )
        return " ".join(tokens)

    originals = [rng.choices("abcdef", k=rng.randint(4, 14)) for _ in range(25)]
    rows = [
        (n, "\n".join(map(apply_random_edits, rng.choices(originals, k=6))))
        for n in range(30)
    ]
    expected = list(brute_force_line_dedup(rows, words_of, 4, max_edits))
    assert all(
        expected != list(brute_force_line_dedup(rows, words_of, 4, max_edits + n))
        for n in (-1, 1)
    )
    deduped_df = lines.deduplicate_lines(
        documents(spark, rows), min_units=4, max_edits=max_edits
    )
    assert_same_rows(deduped_df, expected)


def test_removes_near_duplicates_of_five_to_seven_words_by_default(spark):
    # The lines and their variants are synthetic.
    pairs = [
        ("the ferry leaves at nine today", "the ferry leaves at ten today"),
        ("bring your own warm coat", "bring your own dry coat"),
        ("no dogs on the upper deck", "no big dogs on the upper deck"),
        ("tickets are sold on board only", "tickets are sold on board"),
        ("open on Monday", "open on Friday"),
    ]
    original_text, edited_text = map("\n".join, zip(*pairs))
    docs = documents(
        spark,
        [(1, original_text), (2, edited_text), (3, "the ferry sails at nine today")],
    )
    expected = [
        (1, original_text, 5, 0, 0),
        (2, "open on Friday", 5, 0, 4),
        (3, "", 1, 0, 1),
    ]
    assert_same_rows(lines.deduplicate_lines(docs), expected)
    assert_same_rows(
        lines.drop_duplicate_lines(docs),
        with_extra_columns(r[:2] for r in expected[:2]),
    )


def test_long_lines_with_few_words_use_character_matching(spark):
    # The lines, the URL and their variants are synthetic.
    cjk_line = "渡轮今天上午九点从北码头出发😀"
    url_line = "see example.org/timetable/summer"
    unique_lines = [
        cjk_line,
        url_line,
        cjk_line.replace("上午", "夜里"),
        " ".join(cjk_line),
        "Deck 1",
        "Deck 2",
    ]
    near_duplicates = [
        cjk_line.replace("九", "十"),
        cjk_line[:-1],
        f"小{cjk_line}",
        f" {url_line}s",
    ]
    original_text = "\n".join(unique_lines)
    edited_text = "\n".join([*near_duplicates, url_line.replace(" ", "\t ")])
    deduped_df = lines.deduplicate_lines(
        documents(spark, [(1, original_text), (2, edited_text)])
    )
    assert_same_rows(deduped_df, [(1, original_text, 6, 0, 0), (2, "", 5, 1, 4)])


def test_max_edits_must_be_less_than_min_units(spark):
    with pytest.raises(ValueError, match="less than min_units"):
        lines.deduplicate_lines(documents(spark, []), min_units=3, max_edits=3)


def test_handles_edge_case_rows_boilerplate_and_templates(spark):
    edge_case_rows = make_edge_case_documents()
    unique_line = generate_text(Random(1), 12)
    longest_text = max((text or "" for _, text in edge_case_rows), key=len)
    boilerplate_rows = [
        (2_000 + n, f"this page was last changed by editor{n} today\nmenu")
        for n in range(300)
    ]
    rows = [
        *edge_case_rows,
        *boilerplate_rows,
        (3_000, f"{longest_text} more\n\n{unique_line}\nTwo words"),
    ]
    deduped_df = lines.drop_duplicate_lines(documents(spark, rows))
    assert_same_rows(
        deduped_df,
        with_extra_columns(
            [
                *edge_case_rows,
                boilerplate_rows[0],
                (3_000, f"\n{unique_line}\nTwo words"),
            ]
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(lines.deduplicate_lines(documents(spark, []))) == []


def test_bloom_filter_join_filters_rows_before_shuffle(spark):
    large_df = spark.range(9_000)
    small_df = spark.range(0, 9_000, 100)
    with temporary_settings(spark, NO_BROADCAST_CONF):
        joined_df = lines._bloom_filter_join(large_df, small_df, ["id"])
        assert get_plan(joined_df).index("SortMergeJoin") < get_plan(joined_df).index(
            "BroadcastHashJoin"
        )
        assert_same_rows(joined_df, collect_rows(small_df))


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_check_rejects_hash_collision_false_positives(spark, max_edits):
    rng = Random(2)
    pairs = [
        [rng.choices("ab", k=rng.randint(1, 7)) for _ in range(2)] for _ in range(400)
    ]
    pairs_df = spark.createDataFrame(pairs, "left array<string>, right array<string>")
    result_df = pairs_df.select(
        lines._is_within_edit_distance(col("left"), col("right"), max_edits)
    )
    assert collect_rows(result_df) == [
        (edit_distance(*pair) <= max_edits,) for pair in pairs
    ]
