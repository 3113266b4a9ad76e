"""Deduplicate lines with a deletion-neighbourhood join, using only built-in DataFrame functions.

Each line is split into units: words or characters. A line is removed if any earlier line in the
corpus, ordered by ``doc_id`` and then position, is within edit distance ``max_edits``. An edit
inserts, deletes or substitutes one unit. Lines are compared against the input, so the earlier line
counts even if it is also removed. Long lines with too few words for word-level matching, as in
scripts without spaces, are compared with each other at the character level.

1. Collapse exact duplicates to their first occurrence, so boilerplate does not create hot keys.
2. Split each line into ``max_edits + 1`` segments, at least one of which must survive the edits.
   Lines that share no segment with another line cannot be near duplicates and are pruned.
3. For each remaining line, emit a hashed key for every variant with up to ``max_edits`` units
   deleted. Join each variant to the earliest line in its bucket, avoiding an all-pairs join (Bocek
   et al., "Fast Similarity Search in Large Dictionaries", 2007).
4. Verify the edit distance of each candidate pair on the original units.

Step 3 generates about ``n ** max_edits`` variants for a line of n units, so one edit works for any
text, while higher values are only practical for short lines. Lines without words, null texts and
empty texts are always preserved. Null ids sort last. Rows with the same id and text are treated as
one document and all get the same result. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    array_size,
    array_union,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    getbit,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidemark.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    Checkpoint,
    checkpoint,
    with_document_key,
    temporary_checkpoints,
)
from tidemark.operators.layout import skew_aware_join, union_by_name

UnitSplitter = Callable[[Column], Column]

MIN_UNITS = 5
MAX_EDITS = 1
MAX_BLOOM_FILTER_WORDS = 2**21

# About five short words, with or without spaces: 20 Latin letters or 7 Chinese characters.
LONG_LINE_BYTES = 20

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]


def words(line: Column) -> Column:
    """Split a line into words for word-level edit distance, ignoring whitespace."""
    return regexp_extract_all(line, lit(WORD_PATTERN), 0)


def characters(line: Column) -> Column:
    """Split a line into characters for character-level edit distance."""
    return split(line, "")


def deduplicate_lines(
    docs: DataFrame,
    splitter: UnitSplitter = words,
    min_units: int = MIN_UNITS,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Remove duplicate lines and report line counts for each document.

    Return ``doc_id``, the remaining ``text``, ``n_lines``, ``n_exact`` and ``n_near``. The last two
    count the lines removed as exact and near duplicates.

    A single edit can change the meaning of a short line, so a line with fewer than ``min_units``
    units is matched by character if it has at least ``LONG_LINE_BYTES`` bytes, and otherwise only
    matches exact duplicates.
    """
    deduped_df = _rewrite(docs, splitter, min_units, max_edits)
    return deduped_df.select("row.doc_id", "text", "n_lines", "n_exact", "n_near")


def drop_duplicate_lines(
    docs: DataFrame,
    splitter: UnitSplitter = words,
    min_units: int = MIN_UNITS,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Remove duplicate lines from ``text``, dropping documents that lose all their words."""
    is_unchanged = col("n_exact") + col("n_near") == 0
    deduped_df = _rewrite(docs, splitter, min_units, max_edits)
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _get_comparison_units(
    line: Column, splitter: UnitSplitter, min_units: int
) -> Column:
    """Split a line into units, falling back to characters for long lines with too few units.

    Fallback characters get a newline suffix so they never match single-letter words.
    """
    units = splitter(line)
    if splitter is characters:
        return units
    normalised = array_join(units, " ")
    is_unspaced = (size(units) < min_units) & (
        octet_length(normalised) >= LONG_LINE_BYTES
    )
    suffixed = regexp_replace(normalised, "(?s).", "$0\n")
    return when(is_unspaced, regexp_extract_all(suffixed, lit("(?s).\n"), 0)).otherwise(
        units
    )


def _find_duplicate_lines(
    docs: DataFrame,
    splitter: UnitSplitter,
    min_units: int,
    max_edits: int,
    materialise: Checkpoint,
) -> DataFrame:
    """Return the document key, zero-based ``line_no`` and ``exact`` flag of each line to remove."""
    exploded_lines = posexplode(split("row.text", "\n")).alias("line_no", "line")
    lines_df = (
        with_document_key(docs)
        .select(*DOCUMENT_KEY, exploded_lines)
        .filter(col("line").rlike(WORD_PATTERN))
    )
    units = _get_comparison_units(col("line"), splitter, min_units)
    unit_cols = [struct(*_LINE_KEY).alias("place"), units.alias("units")]

    content_hash = unhex(substring(sha2(array_join("units", " "), 256), 1, 32))
    segment_keys = when(
        size("units") >= min_units, _segment_keys(col("units"), max_edits)
    )
    hash_cols = [content_hash.alias("content"), segment_keys.alias("segments")]
    hashes_df = materialise(lines_df.select(*unit_cols).select("place", *hash_cols))
    distinct_df = materialise(
        hashes_df.groupBy("content").agg(
            F.min("place").alias("earliest"),
            any_value("segments").alias("segments"),
            count("*").alias("copies"),
        )
    )
    repeated_df = distinct_df.filter(col("copies") > 1).select("content", "earliest")
    exact_duplicates_df = _bloom_filter_join(
        hashes_df, repeated_df, ["content"]
    ).filter(col("place") != col("earliest"))

    segments_df = distinct_df.select("earliest.*", explode("segments").alias("key"))
    candidate_keys_df = materialise(
        _filter_duplicate_keys(segments_df, materialise).select(*_LINE_KEY).distinct()
    )
    candidates_df = materialise(
        _bloom_filter_join(lines_df, candidate_keys_df, _LINE_KEY)
        .dropDuplicates(_LINE_KEY)
        .select(*unit_cols)
    )
    near_duplicates_df = _find_near_duplicates(candidates_df, max_edits, materialise)
    return exact_duplicates_df.select("place.*", lit(True).alias("exact")).union(
        near_duplicates_df.select("place.*", lit(False))
    )


def _rewrite(
    docs: DataFrame, splitter: UnitSplitter, min_units: int, max_edits: int
) -> DataFrame:
    if not 0 < max_edits < min_units:
        raise ValueError("max_edits must be at least 1, and less than min_units")
    with temporary_checkpoints(docs.sparkSession) as materialise:
        duplicates_by_doc = _find_duplicate_lines(
            docs, splitter, min_units, max_edits, materialise
        ).groupBy(*DOCUMENT_KEY)
        removals_df = checkpoint(
            duplicates_by_doc.agg(
                collect_set(when(col("exact"), col("line_no"))).alias("exact"),
                collect_set(when(~col("exact"), col("line_no"))).alias("near"),
            )
        )
    empty_array = array().cast("array<int>")
    joined_df = with_document_key(docs).join(removals_df, DOCUMENT_KEY, "left")
    split_df = joined_df.select(
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce("exact", empty_array).alias("exact"),
        coalesce("near", empty_array).alias("near"),
    )
    line_indices = sequence(lit(0), array_size("lines") - 1)
    keep_indices = array_except(line_indices, concat("exact", "near"))
    return split_df.select(
        "row",
        array_join(transform(keep_indices, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        size("exact").alias("n_exact"),
        size("near").alias("n_near"),
    )


def _segment_keys(units: Column, max_edits: int) -> Column:
    """Hash each slice of a line that could match a segment of an equal-length or shorter line.

    At least one unedited segment has no more edits on either side than there are segments on that
    side, which bounds how far it can shift (Li et al., "Pass-Join", 2011).
    """
    keys = []
    for length_diff, segment in product(range(max_edits + 1), repeat=2):
        length, segments_after = size(units) - length_diff, max_edits - segment
        start, end = (
            (length * n / (max_edits + 1)).cast("int") for n in (segment, segment + 1)
        )
        for shift in range(
            max(-segment, length_diff - segments_after),
            min(segment, length_diff + segments_after) + 1,
        ):
            segment_units = F.slice(
                units, greatest(start + shift, lit(0)) + 1, end - start
            )
            keys.append(xxhash64(length, lit(segment), segment_units))
    return array(*keys)


def _filter_duplicate_keys(df: DataFrame, materialise: Checkpoint) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys_df = materialise(
        df.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    return _bloom_filter_join(df, duplicate_keys_df, ["key"])


def _bloom_filter_join(
    large_df: DataFrame, small_df: DataFrame, on: list[str]
) -> DataFrame:
    """Run a selective join, using a size-capped Bloom filter to prune rows before the shuffle.

    This must be an inner join: Catalyst would reorder a semi join to run before the filter.
    """
    n_words = min(small_df.count() // 4 + 1, MAX_BLOOM_FILTER_WORDS)
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(n_words)).alias("word")
    shifts = (
        shiftrightunsigned(key_hash, offset).cast("int") % 64 for offset in (40, 46, 52)
    )
    bits = (call_function("shiftleft", one, shift) for shift in shifts)
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_df = small_df.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    probed_df = large_df.select("*", word_index).join(broadcast(bloom_df), "word")
    return (
        probed_df.filter(col("bits").bitwiseAND(mask) == mask)
        .select(large_df.columns)
        .join(small_df, on)
    )


def _find_near_duplicates(
    lines_df: DataFrame, max_edits: int, materialise: Checkpoint
) -> DataFrame:
    """Given distinct lines, return the ``place`` of each within ``max_edits`` of an earlier one."""
    variants_df = _filter_duplicate_keys(
        materialise(_generate_deletion_variants(lines_df, max_edits)), materialise
    )
    pairs_df = _find_earliest_matches(materialise(variants_df), max_edits)
    pair_units_df = pairs_df.join(lines_df, "place").join(
        lines_df.toDF("earlier", "earlier_units"), "earlier"
    )
    verified_df = pair_units_df.filter(
        _is_within_edit_distance(col("units"), col("earlier_units"), max_edits)
    )
    return verified_df.select("place").distinct()


def _generate_deletion_variants(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Generate every variant of each line with 0 to ``max_edits`` units deleted.

    ``gaps`` holds the deletion positions, and ``key`` is the XOR of the ``(unit, position)``
    hashes. Units after a deletion shift left by one, so a cumulative XOR computes the keys for
    every position of the final deletion in one pass.
    """
    gaps = array_append("gaps", col("position")).alias("gaps")
    is_ordered = col("position") >= zeroifnull(array_max("gaps"))
    exploded_units = posexplode("units").alias("position", "unit")
    remaining_units = F.filter("units", lambda _, i: i != col("position")).alias(
        "units"
    )
    base_dfs = [
        lines_df.select("place", array().cast("array<int>").alias("gaps"), "units")
    ]
    while len(base_dfs) < max_edits:
        base_dfs.append(
            base_dfs[-1]
            .select("*", exploded_units)
            .filter(is_ordered)
            .select("place", gaps, remaining_units)
        )

    units_df = (
        union_by_name(base_dfs)
        .repartition("place", "gaps")
        .select("place", "gaps", exploded_units)
    )
    hashes_df = units_df.select(
        "place",
        "gaps",
        "position",
        xxhash64("unit", "position").alias("staying"),
        xxhash64("unit", col("position") - 1).alias("moved"),
    )
    window = Window.partitionBy("place", "gaps").orderBy("position")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor("staying").over(running_window).bitwiseXOR(col("staying"))
    suffix_hash = (
        bit_xor("moved")
        .over(full_window)
        .bitwiseXOR(bit_xor("moved").over(running_window))
    )
    variants_df = hashes_df.withColumn(
        "key", prefix_hash.bitwiseXOR(suffix_hash)
    ).filter(is_ordered)

    unit_hashes = transform("units", lambda unit, position: xxhash64(unit, position))
    line_hash = aggregate(
        unit_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    return variants_df.select("place", gaps, "key").union(
        base_dfs[0].select("place", "gaps", line_hash)
    )


def _find_earliest_matches(variants_df: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(place, earlier)`` pairs for each variant's earliest match within ``max_edits``.

    When two variants are equal, a shared gap is one substitution and any other gap is one deletion.
    Each variant is therefore assigned to one bucket per subset of its gaps treated as
    substitutions, and each bucket tracks its earliest line for every deletion budget.
    """
    subset_masks = sequence(
        lit(0), call_function("shiftleft", lit(1), size("gaps")) - 1
    )
    substitutions = F.filter("gaps", lambda _, i: getbit("choice", i) == 1)
    members_df = variants_df.withColumn("choice", explode(subset_masks)).select(
        "place",
        xxhash64("key", substitutions).alias("bucket"),
        (size("gaps") - bit_count("choice")).alias("deletions"),
        (max_edits - size("gaps")).alias("spare_edits"),
    )
    earliest_by_budget = [
        F.min(when(col("deletions") <= n, col("place"))) for n in range(max_edits + 1)
    ]
    buckets_df = members_df.groupBy("bucket").agg(
        array(*earliest_by_budget).alias("firsts")
    )
    earliest_match = get("firsts", "spare_edits").alias("earlier")
    pairs_df = skew_aware_join(members_df, buckets_df, ["bucket"]).select(
        "place", earliest_match
    )
    return pairs_df.filter(col("earlier") < col("place")).distinct()


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the edit distance between two sequences is at most ``max_edits``.

    The search alternates between skipping the common prefix and trying each edit. In each state,
    ``read`` is the position in ``left`` and ``ahead`` is the offset of ``right`` relative to it.
    """

    def make_state(position: Column, offset: Column) -> Column:
        return struct(position.cast("int").alias("read"), offset.alias("ahead"))

    def skip_matches(position: Column, offset: Column) -> Column:
        suffixes = (
            F.slice(s, n + 1, size(s))
            for s, n in ((left, position), (right, position + offset))
        )
        matches = array_append(zip_with(*suffixes, lambda a, b: a.eqNullSafe(b)), False)
        return make_state(position + array_position(matches, False) - 1, offset)

    def expand_state(state: Column) -> Column:
        edits = ((1, 0), (1, -1), (0, 1))
        return array(
            *(
                skip_matches(state.read + step, state.ahead + shift)
                for step, shift in edits
            )
        )

    reachable_states = aggregate(
        sequence(lit(1), lit(max_edits)),
        array(skip_matches(lit(0), lit(0))),
        lambda states, _: array_union(states, flatten(transform(states, expand_state))),
    )
    return array_contains(
        reachable_states, make_state(size(left), size(right) - size(left))
    )
