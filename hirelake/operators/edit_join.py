"""Exact similarity self-join for texts within edit distance two, without an all-pairs comparison.

Two filters generate candidate pairs, and neither has false negatives:

* Segments (Li, Deng, Wang and Feng, "Pass-Join", 2011). Two edits leave one of three segments intact and
  only slightly shifted. This needs few signatures, but texts with common substrings create oversized buckets.
* Deletions (Bocek, Hunt and Stiller, "FastSS", 2007). Texts two edits apart become equal when at most
  two characters are deleted from each. Only near-duplicates match, but a text of length n has about
  n * n / 2 signatures.

Texts in a bucket are compared directly when that is cheaper than generating their deletion variants;
other buckets fall back to the deletion filter. The cost per text therefore depends on its length and its
number of true matches, not on the size of its block.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.deletions import find_deletion_candidates
from hirelake.operators.keyed import union_all
from hirelake.operators.skew import skew_join, disable_broadcast
from hirelake.sources.scratch import materialize

MAX_EDITS = 2
# Characters consumed from each text by a substitution, a deletion and an insertion.
_EDIT_OPERATIONS = ((1, 1), (1, 0), (0, 1))
# Verifying one candidate pair costs about as much as generating and shuffling this many deletion signatures.
_COMPARISON_COST = 8
_NUM_SEGMENTS = MAX_EDITS + 1
# (length difference to the shorter text, its segment index, that segment's shift in this text)
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_NUM_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def edit_distance_join(
    df: DataFrame, block_by: Sequence[str], text_col: str, anchor: Column | None = None
) -> DataFrame:
    """Return pairs of distinct ``text_col`` values that are one or two code-point edits apart within each block.

    ``block_by`` lists the blocking keys, with nulls treated as equal. The result has those columns, ``text_a``
    (the smaller), ``text_b`` and ``edits``. If an ``anchor`` condition is given, at least one text in each
    pair must satisfy it, which is useful for dictionary lookups.
    """
    # The constant field keeps the struct valid when block_by is empty.
    block_key = F.struct(F.lit(0).alias("_any"), *block_by).alias("values")
    texts = df.dropna(subset=text_col).groupBy(block_key, F.col(text_col).alias("text"))
    texts = texts.agg(
        F.bool_or(F.lit(True) if anchor is None else anchor).alias("anchor")
    )
    texts = materialize(texts.withColumn("block", F.xxhash64("values")))
    texts = skew_join(
        texts,
        texts.groupBy("block").count().filter("count > 1"),
        ["block"],
        "left_semi",
    )
    texts = materialize(texts.withColumn("id", F.monotonically_increasing_id()))

    signatures = _build_segment_signatures(texts)
    fallback_texts = texts.join(
        signatures.filter("crowded").select("id"), "id", "left_semi"
    )
    candidates = union_all(
        _join_on_segments(signatures.filter("not crowded")),
        find_deletion_candidates(fallback_texts),
    )
    pairs = candidates.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()

    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select("id", F.struct("values", "text", "anchor")).toDF(
                side, f"row_{side}"
            ),
            side,
        )
    pairs = pairs.filter(
        "row_a.values = row_b.values and (row_a.anchor or row_b.anchor)"
    ).select(
        *[F.col("row_a.values")[name].alias(name) for name in block_by],
        F.least("row_a.text", "row_b.text").alias("text_a"),
        F.greatest("row_a.text", "row_b.text").alias("text_b"),
        _bounded_edit_distance(F.col("row_a.text"), F.col("row_b.text")).alias("edits"),
    )
    return pairs.filter(F.col("edits").isin(1, MAX_EDITS))


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return each pair from :func:`edit_distance_join` in both orders, as ``(left_col, right_col, edits)``."""
    ordered_pairs = F.arrays_zip(
        F.array("text_a", "text_b"), F.array("text_b", "text_a")
    )
    return pairs.select(F.inline(ordered_pairs).alias(left_col, right_col), "edits")


def _bounded_edit_distance(a: Column, b: Column) -> Column:
    """Return the edit distance if it is at most two, else null, in O(n log n). Spark's built-in is quadratic.

    After stripping their common prefix and suffix, two texts differ in both their first and last
    characters. One edit must therefore occur at each end, and the substrings between must be equal.
    """

    def find_affix_length(
        take_affix: Callable, max_length: Column, finish: Callable[[Column], Column]
    ) -> Column:
        """Binary search for the common prefix or suffix length, up to ``max_length``, and apply ``finish`` to it."""

        def extend(acc: Column, bit: Column) -> Column:
            length = acc + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                (length <= max_length)
                & (take_affix(a, length) == take_affix(b, length)),
                length,
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0)),
            F.lit(0),
            extend,
            finish,
        )

    def count_edits(prefix_len: Column, suffix_len: Column) -> Column:
        def trim_ends(text: Column, first: int, last: int) -> Column:
            return F.substring(
                text,
                prefix_len + (first + 1),
                F.length(text) - prefix_len - suffix_len - (first + last),
            )

        edit_pairs = product(_EDIT_OPERATIONS, repeat=2)
        within_two_edits = reduce(
            or_,
            (
                trim_ends(a, first[0], last[0]) == trim_ends(b, first[1], last[1])
                for first, last in edit_pairs
            ),
        )
        mismatch_len = F.greatest(F.length(a), F.length(b)) - prefix_len - suffix_len
        return F.when(mismatch_len < MAX_EDITS, mismatch_len).when(
            within_two_edits, MAX_EDITS
        )

    min_len = F.least(F.length(a), F.length(b))
    return find_affix_length(
        F.left,
        min_len,
        lambda prefix_len: find_affix_length(
            F.right,
            min_len - prefix_len,
            lambda suffix_len: count_edits(prefix_len, suffix_len),
        ),
    )


def _build_segment_signatures(texts: DataFrame) -> DataFrame:
    """Return ``(bucket, id, anchor, own, crowded)`` for buckets where a text's own segment matches another text."""
    probes = F.array(*[F.struct(*map(F.lit, probe)) for probe in _PROBES])
    probed = texts.select("*", F.inline(probes).alias("shorter", "segment", "shift"))
    length = F.length("text") - F.col("shorter")
    start, stop = (
        F.floor(length * (F.col("segment") + offset) / _NUM_SEGMENTS).cast("int")
        for offset in (0, 1)
    )
    segment_text = F.substring("text", start + F.col("shift") + 1, stop - start)
    signatures = probed.filter(length >= 0).select(
        F.xxhash64("block", length, "segment", segment_text).alias("bucket"),
        "id",
        "anchor",
        ((F.col("shorter") == 0) & (F.col("shift") == 0)).alias("own"),
        (F.pow(length, 2) / 2).alias("deletions"),
    )
    buckets = signatures.groupBy("bucket").agg(
        (F.bool_or("own") & F.bool_or("anchor") & (F.min("id") < F.max("id"))).alias(
            "meets"
        ),
        (F.count_if("anchor") * _COMPARISON_COST > F.max("deletions")).alias("crowded"),
    )
    matched = skew_join(
        disable_broadcast(signatures.drop("deletions")),
        buckets.filter("meets"),
        ["bucket"],
    )
    return disable_broadcast(materialize(matched.drop("meets")))


def _join_on_segments(signatures: DataFrame) -> DataFrame:
    anchors = (
        signatures.filter("anchor")
        .select("bucket", "id", "own")
        .toDF("bucket", "a", "own_a")
    )
    candidates = signatures.select("bucket", "id", "own", "anchor").toDF(
        "bucket", "b", "own_b", "anchor_b"
    )
    joined = skew_join(candidates, anchors, ["bucket"])
    return joined.filter("a != b and (own_a or (own_b and not anchor_b))").select(
        "a", "b"
    )
