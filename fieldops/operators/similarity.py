"""Find strings within an edit distance of one without pairwise comparison.

Two strings differ by at most one insertion, deletion or substitution if and only if both match
some pattern ``head?tail``, where ``?`` matches zero or one character. Strings are therefore
grouped by the wildcard patterns they match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    overlay,
    right,
    sequence,
    sha2,
    substr,
    unhex,
)

from fieldops.operators.joins import look_up

MAX_PIECE_LENGTH = 256


def build_one_edit_edges(texts: DataFrame, text: str, within: str) -> DataFrame:
    """Build edges (``source``, ``target``) connecting strings within an edit distance of one.

    ``texts`` has one ``node`` per distinct non-empty string in each ``within`` group. Strings that
    match a pattern are all within one edit of each other, so each is linked only to the minimum
    node. This gives the same connected components as linking all pairs, with far fewer edges.
    """
    segments = _build_wildcard_segments(texts, text, within)
    # Two strings must match outside the segment containing the edit. This prunes most segments.
    shared_contexts = (
        segments.groupBy("around").count().filter(col("count") > 1).select("around")
    )
    segment = col("piece")
    wildcard_pos = col("gap")
    patterns = (
        look_up(segments, shared_contexts, ["around"], row_id=["node"], how="semi")
        .withColumn(
            "gap", explode(sequence(lit(1), length(segment) + 1 - col("fills")))
        )
        .withColumn("rest", overlay(segment, lit(""), wildcard_pos, col("fills")))
    )
    # The alphabet size limits how many strings match a pattern, which bounds each window partition.
    min_node = F.min("node").over(Window.partitionBy("around", "gap", "rest"))
    edges = patterns.select(col("node").alias("source"), min_node.alias("target"))
    return edges.filter(col("source") != col("target"))


def _build_wildcard_segments(texts: DataFrame, text: str, within: str) -> DataFrame:
    """Return each segment (``piece``) that may hold the wildcard, and its context hash (``around``).

    ``fills`` is the number of characters the wildcard matches, 0 or 1. Segment boundaries depend on
    the length excluding the wildcard, so strings that match the same pattern are split the same
    way. Short strings are split in half.
    """
    fixed_length = length(text) - col("fills")
    prefix_length = col("head")
    segment_length = least((fixed_length / 2).cast("int") + 1, lit(MAX_PIECE_LENGTH))
    suffix_length = greatest(fixed_length - prefix_length - segment_length + 1, lit(0))
    context = concat_ws(
        ":",
        fixed_length,
        prefix_length,
        left(text, prefix_length),
        right(text, suffix_length),
        within,
    )
    return (
        texts.withColumn("fills", explode(lit([0, 1])))
        .withColumn("head", explode(sequence(lit(0), fixed_length, segment_length)))
        .select(
            "node",
            "fills",
            substr(
                text, prefix_length + 1, length(text) - prefix_length - suffix_length
            ).alias("piece"),
            unhex(sha2(context, 256)).alias("around"),
        )
    )
