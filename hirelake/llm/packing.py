"""Batch sequences by length, using bucket boundaries that minimize padding."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.corpus import replicate_rows
from hirelake.operators.ordered import number_rows
from hirelake.operators.skew import skew_join
from hirelake.sources.scratch import materialize


@dataclass(frozen=True)
class BatchingConfig:
    """Settings for grouping sequences of up to ``max_length`` tokens into at most ``buckets`` length buckets.

    Each batch holds up to ``batch_tokens`` tokens, including padding.
    """

    max_length: int = 4096
    buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.max_length <= self.batch_tokens or self.buckets < 1:
            raise ValueError(
                "there must be a bucket, and a batch must have room for the longest sequence"
            )


def plan_batches(
    docs: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``n_tokens``) to a batch, returning one row per sequence.

    Documents are split into sequences of at most ``max_length`` tokens, identified by ``doc_id``,
    ``token_start`` and ``n_tokens``. Each is padded to the ``padded_length`` of its ``bucket`` and assigned
    a ``slot`` in batch ``batch_id``. Sequences are in seeded order, and only a bucket's last batch can be
    partial. Only the length histogram, at most ``max_length`` rows, is collected to the driver.

    A document with a zero or null token count gets one row with 0 tokens and no batch. Null is treated
    as a regular id, and duplicate rows are assigned independently. Other columns are ignored.
    """
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    step = F.lit(config.max_length)
    doc_counts = materialize(
        docs.groupBy("doc_id", length.alias("length")).agg(F.count("*").alias("copies"))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), step)
    sequences = doc_counts.withColumn("token_start", F.explode(starts))
    sequences = sequences.withColumn(
        "n_tokens", F.least(F.col("length") - F.col("token_start"), step)
    )
    non_empty = sequences.filter("n_tokens > 0")

    histogram = dict(non_empty.groupBy("n_tokens").sum("copies").collect())
    boundaries = find_optimal_boundaries(histogram, config.buckets)
    bucket_sizes = (
        np.bincount(
            np.searchsorted(boundaries, list(histogram)), list(histogram.values())
        )
        .astype(int)
        .tolist()
    )
    capacities = [config.batch_tokens // boundary for boundary in boundaries]
    batch_offsets = accumulate(
        (-(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)),
        initial=0,
    )

    def lookup_by_bucket(values) -> Column:
        return _long_array_literal(values)[F.col("bucket")]

    bucket = F.size(
        F.filter(
            _long_array_literal(boundaries),
            lambda boundary: boundary < F.col("n_tokens"),
        )
    )
    sequence_cols = ["doc_id", "token_start", "n_tokens"]
    sort_hash = F.xxhash64(F.lit(config.seed), "copy", *sequence_cols)
    bucketed = replicate_rows(non_empty, "copies", "copy").select(
        *sequence_cols, bucket.alias("bucket"), sort_hash.alias("draw")
    )
    index_in_bucket = F.col("place") - lookup_by_bucket(
        accumulate(bucket_sizes, initial=0)
    )
    assignments = number_rows(
        bucketed, ["bucket", "draw", *sequence_cols], "place", start=0
    ).select(
        *sequence_cols,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets)
            + F.call_function("div", index_in_bucket, lookup_by_bucket(capacities))
        ).alias("batch_id"),
        (index_in_bucket % lookup_by_bucket(capacities)).cast("int").alias("slot"),
    )
    return assignments.unionByName(
        sequences.filter("n_tokens = 0").select(sequence_cols), allowMissingColumns=True
    )


def fill_batches(plan: DataFrame, tokenized: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per batch of ``plan``: ``doc_ids``, unpadded ``lengths`` and the padded ``input_ids`` matrix.

    ``tokenized`` has ``doc_id`` and ``token_ids``. Duplicate rows are allowed, but an id with
    conflicting token sequences raises an error, since the plan cannot distinguish them.
    """
    token_bounds = tokenized.groupBy("doc_id").agg(
        F.min("token_ids").alias("low"), F.max("token_ids").alias("high")
    )
    conflict_error = F.raise_error(
        F.lit("one doc_id has several different token sequences")
    )
    tokens = token_bounds.select(
        "doc_id",
        F.when(F.expr("low != high"), conflict_error)
        .otherwise(F.col("low"))
        .alias("ids"),
    )
    sequences = skew_join(
        plan.dropna(subset="batch_id"), tokens, ["doc_id"], nulls_match=True
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("padded_length") - F.col("n_tokens")).cast("int")
    )
    padded = F.concat(
        F.slice("ids", F.col("token_start") + 1, F.col("n_tokens")), padding
    )
    slots = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded.alias("ids")))
    )
    batches = sequences.groupBy("batch_id").agg(slots.alias("slots"))
    return batches.selectExpr(
        "batch_id",
        "slots.doc_id doc_ids",
        "slots.n_tokens lengths",
        "slots.ids input_ids",
    )


def find_optimal_boundaries(histogram: dict[int, int], max_buckets: int) -> list[int]:
    """Return at most ``max_buckets`` ascending bucket upper bounds that minimize total padding.

    Uses divide-and-conquer dynamic programming: ``min_costs[j]`` is the minimum padded size of the ``j``
    shortest lengths with the buckets so far. The optimal start of the last bucket is non-decreasing
    in ``j``, so each additional bucket takes O(n log n) time.
    """
    lengths = sorted(histogram)
    if len(lengths) <= max_buckets:
        return lengths
    prefix_counts = np.array([0, *accumulate(histogram[length] for length in lengths)])
    padded_lengths = np.array([0, *lengths])
    min_costs = prefix_counts * padded_lengths
    backpointers = []
    for _ in range(max_buckets - 1):
        prev_costs, min_costs, best_starts = (
            min_costs,
            np.zeros_like(min_costs),
            np.zeros_like(min_costs),
        )
        pending_ranges = [(1, len(lengths), 0, len(lengths) - 1)]
        while pending_ranges:
            min_end, max_end, min_start, max_start = pending_ranges.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                starts = slice(min_start, min(max_start, end - 1) + 1)
                costs = (
                    prev_costs[starts]
                    + (prefix_counts[end] - prefix_counts[starts]) * padded_lengths[end]
                )
                start = min_start + int(costs.argmin())
                min_costs[end], best_starts[end] = costs[start - min_start], start
                pending_ranges += [
                    (min_end, end - 1, min_start, start),
                    (end + 1, max_end, start, max_start),
                ]
        backpointers.append(best_starts)
    ends = accumulate(
        reversed(backpointers),
        lambda end, best_starts: best_starts[end],
        initial=len(lengths),
    )
    return sorted(lengths[end - 1] for end in ends if end)


def _long_array_literal(values) -> Column:
    return F.lit(list(values)).cast("array<long>")
