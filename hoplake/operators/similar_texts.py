"""Exact edit-distance similarity join that uses blocking to avoid comparing all pairs in a group.

If two strings are at most ``k`` edits apart and one is split into ``k + 1`` segments, at least one
segment occurs unchanged in the other, near the same position (Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2011). After removing that segment, the remainders are still at most ``k`` edits apart.
Segments therefore serve as blocking keys, and a block that is still oversized, e.g. because most
names end in "Brewing Company", is split again on the remainders.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.operators.joins import join_summary
from hoplake.scratch import materialize


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    key: str,
    max_edits: int,
    block_threshold: int = 64,
) -> DataFrame:
    """Find left and right ``text`` pairs with the same ``key`` and at most ``max_edits`` apart.

    Returns the key, ``left_text``, ``right_text`` and ``edits`` for each distinct pair. A block is
    compared pairwise once either side has at most ``block_threshold`` texts; the threshold only
    affects performance.
    """
    entries = _build_block_entries(left, key, True, 0).union(
        _build_block_entries(right, key, False, max_edits)
    )
    candidate_dfs = []
    while True:
        entries = materialize(
            join_summary(
                entries, _compute_block_stats(entries, block_threshold), ["block"]
            )
        )
        needs_split = F.col("is_crowded") & (
            F.col("width") - F.col("shared") > max_edits
        )
        candidate_dfs.append(
            entries.filter(~needs_split).select(key, "block", "is_left", "text")
        )
        oversized_df = entries.filter(needs_split)
        if oversized_df.isEmpty():
            return _match_by_edit_distance(
                reduce(DataFrame.union, candidate_dfs), key, max_edits
            )
        entries = _split_into_segments(
            _strip_common_affixes(oversized_df), key, max_edits
        )


def _build_block_entries(
    texts: DataFrame, key: str, is_left: bool, length_tolerance: int
) -> DataFrame:
    """Block texts by key and length. All left-side remainders in a block have length ``width``."""
    length = F.length("text")
    width = F.explode(
        F.sequence(length - length_tolerance, length + length_tolerance)
    ).alias("width")
    widths_df = texts.select(key, "text").distinct().select(key, "text", width)
    return widths_df.withColumns(
        {
            "is_left": F.lit(is_left),
            "rest": F.col("text"),
            "block": F.xxhash64(key, "width"),
        }
    )


def _compute_block_stats(entries: DataFrame, block_threshold: int) -> DataFrame:
    """Return blocks with texts on both sides, with common affix lengths for oversized ones."""
    blocks = entries.groupBy("block").agg(
        F.least(F.count_if("is_left"), F.count_if(~F.col("is_left"))).alias(
            "smaller_side"
        ),
        F.min(F.length("rest")).alias("shortest"),
        F.min("rest").alias("first"),
        F.max("rest").alias("last"),
        F.min(F.reverse("rest")).alias("first_reversed"),
        F.max(F.reverse("rest")).alias("last_reversed"),
    )
    is_oversized = F.col("smaller_side") > block_threshold
    prefix_len = _common_prefix_length(F.col("first"), F.col("last"))
    suffix_len = _common_prefix_length(F.col("first_reversed"), F.col("last_reversed"))
    return blocks.filter(F.col("smaller_side") > 0).select(
        "block",
        is_oversized.alias("is_crowded"),
        F.when(is_oversized, prefix_len).alias("shared_head"),
        F.when(is_oversized, F.least(prefix_len + suffix_len, F.col("shortest"))).alias(
            "shared"
        ),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_arrays = (
        F.regexp_extract_all(text, F.lit("(?s)."), 0) for text in (left, right)
    )
    matches = F.zip_with(*char_arrays, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, which affect neither blocking nor distances."""
    remainder = F.col("rest")
    affix_len = F.col("shared")
    trimmed = remainder.substr(
        F.col("shared_head") + 1, F.length(remainder) - affix_len
    )
    return entries.withColumns({"rest": trimmed, "width": F.col("width") - affix_len})


def _split_into_segments(entries: DataFrame, key: str, max_edits: int) -> DataFrame:
    """Emit one entry per left-text segment and per candidate segment position in a right text."""
    remainder, width, segment_idx, shift = map(
        F.col, ("rest", "width", "number", "shift")
    )

    # Some matching segment has at most `segment_idx` edits before it and the rest after it.
    length_diff = F.length(remainder) - width
    edits_after = max_edits - segment_idx
    shifts = F.sequence(
        F.greatest(-segment_idx, length_diff - edits_after),
        F.least(segment_idx, length_diff + edits_after),
    )
    segments_df = entries.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    )
    segments_df = segments_df.withColumn(
        "shift",
        F.explode(F.when(F.col("is_left"), F.array(F.lit(0))).otherwise(shifts)),
    )

    start, end = (
        F.floor(width * n / (max_edits + 1)).cast("int")
        for n in (segment_idx, segment_idx + 1)
    )
    segment = remainder.substr(start + shift + 1, end - start)
    next_remainder = F.concat(
        F.left(remainder, start + shift), F.substr(remainder, end + shift + 1)
    )
    return segments_df.select(
        key,
        "text",
        "is_left",
        (width - (end - start)).alias("width"),
        next_remainder.alias("rest"),
        F.xxhash64("block", segment_idx, segment).alias("block"),
    )


def _match_by_edit_distance(entries: DataFrame, key: str, max_edits: int) -> DataFrame:
    def select_side(is_left: bool, alias: str) -> DataFrame:
        side_df = entries.filter(F.col("is_left") == is_left)
        return side_df.select(key, "block", F.col("text").alias(alias))

    edits = F.levenshtein("left_text", "right_text", max_edits).alias("edits")
    pairs = select_side(True, "left_text").join(
        select_side(False, "right_text"), [key, "block"]
    )
    return (
        pairs.select(key, "left_text", "right_text", edits)
        .filter("edits >= 0")
        .distinct()
    )
