"""Fuzzy joins on edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substr,
)

from tagtide.functions.columns import alias_columns
from tagtide.operators.skew import skew_join


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Return distinct row pairs whose words are at most ``max_distance`` edits apart, with their ``edit_distance``.

    Each left word is split into ``max_distance + 1`` segments, so any matching word contains at least one segment
    unchanged and near its original position. An equi-join on the segments therefore finds every pair without a
    cross join (Li et al., "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    segments = (
        left.withColumn("_piece_no", explode(lit(list(range(num_segments)))))
        .withColumn("_length", length(left_col))
        .withColumn("_piece", _extract_segment(left_col, num_segments, moved=lit(0)))
    )
    probes = (
        right.select("*", inline(_candidate_alignments(max_distance)))
        .withColumn("_length", length(right_col) - col("_growth"))
        .withColumn(
            "_piece", _extract_segment(right_col, num_segments, moved=col("_moved"))
        )
    )
    distance = levenshtein(left_col, right_col, max_distance).alias("edit_distance")
    return (
        skew_join(probes, segments, ["_length", "_piece_no", "_piece"])
        .select(*left.columns, *right.columns, distance)
        .filter(col("edit_distance") >= 0)
        .distinct()
    )


def _extract_segment(word_col: str, num_segments: int, moved: Column) -> Column:
    """Extract segment ``_piece_no`` using the boundaries for a word of ``_length``, shifted by ``moved``."""
    start = floor(col("_length") * col("_piece_no") / num_segments).cast("int")
    end = floor(col("_length") * (col("_piece_no") + 1) / num_segments).cast("int")
    return substr(word_col, greatest(start + moved, lit(0)) + 1, end - start)


def _candidate_alignments(max_distance: int) -> Column:
    """Enumerate the feasible combinations of segment index, length difference and shift.

    Edits before a segment shift it, and edits after it account for the remaining length difference.
    """
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        struct(
            *alias_columns(
                _piece_no=lit(segment_index),
                _growth=lit(length_diff),
                _moved=lit(shift),
            )
        )
        for segment_index in range(max_distance + 1)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_distance - segment_index
    ]
    return array(*alignments)
