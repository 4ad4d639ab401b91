"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

All sets start in one bucket per run. Each bucket samples one or two MinHash positions and splits on
the values there, so similar sets tend to stay together while dissimilar ones separate quickly. Small
buckets are compared pairwise, as are dense buckets whose sets are too similar to benefit from splitting.
Spark splits buckets until they fit in a task; further splits happen in memory within that task.

Pairs are compared by sketch with a lenient threshold. Only enough edges to connect the similar sets
are returned, so the output size stays linear even for a large cluster of near-duplicates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import find_group_boundaries, mix_hash64, rebatch_by_key
from hirelake.llm.shingles import NUM_MINHASHES, compute_minhashes, shingle_hashes
from hirelake.llm.tiles import in_tiles, label_components
from hirelake.operators.keyed import union_all
from hirelake.operators.skew import skew_join
from hirelake.sources.scratch import materialize

_LEVELS_PER_SHUFFLE = 2
_SMALL_BUCKET = 24
# Stop splitting a bucket once at least this fraction of its sets is similar to a pivot set.
_DENSITY_THRESHOLD = 0.25


@dataclass(frozen=True)
class Paths:
    """Chosen Path parameters. Two sets match if at least ``least_shared`` of their MinHash values agree."""

    runs: int
    least_shared: int
    seed: int = 0

    @classmethod
    def for_recall(cls, threshold: float, recall: float, seed: int = 0) -> "Paths":
        """Choose the fewest runs that find a pair of similarity ``threshold`` with probability at least ``recall``."""
        if not (0.2 <= threshold <= 1 and 0 < recall <= 1 - 1e-9):
            raise ValueError(
                "threshold must lie between 0.2 and 1, and recall between 0 and 1"
            )
        min_matches = int(
            np.searchsorted(
                _shared_token_distribution(threshold).cumsum(),
                (1 - recall) / 4,
                "right",
            )
        )
        candidates = (cls(runs, max(min_matches, 1), seed) for runs in count(1))
        return next(paths for paths in candidates if paths.recall(threshold) >= recall)

    @property
    def branching(self) -> float:
        """The mean number of splits per bucket, just high enough for matching sets to keep a common path."""
        return NUM_MINHASHES / self.least_shared

    def recall(self, similarity: float, depth: int = 200) -> float:
        """Return the probability that two sets match and still share a path after ``depth`` splits."""
        match_ratio = np.arange(self.least_shared, NUM_MINHASHES + 1) / NUM_MINHASHES
        extra_split_prob, base_splits = math.modf(self.branching)
        miss_prob = np.zeros(len(match_ratio))
        for _ in range(depth):
            split_miss_prob = 1 - match_ratio + match_ratio * miss_prob
            miss_prob = split_miss_prob**base_splits * (
                1 - extra_split_prob + extra_split_prob * split_miss_prob
            )
        return float(
            _shared_token_distribution(similarity)[self.least_shared :]
            @ (1 - miss_prob**self.runs)
        )

    def descend(
        self, rows: np.ndarray, paths: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each bucket once, mapping row indices into ``tokens`` and their paths to those of the next level."""
        splits = np.arange(math.ceil(self.branching))
        split_hashes = mix_hash64(
            paths[:, None] ^ mix_hash64(splits.astype(np.uint64) + np.uint64(1))
        )
        parent, split = np.nonzero(
            (split_hashes >> np.uint64(32)) < (self.branching - splits) * 2.0**32
        )
        rows = rows[parent]
        split_hashes = split_hashes[parent, split]
        return rows, mix_hash64(
            split_hashes + tokens[rows, split_hashes % np.uint64(NUM_MINHASHES)]
        )

    def alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sketch pairs that agree in at least ``least_shared`` positions."""
        return (left == right).sum(axis=-1, dtype=np.uint8) >= self.least_shared


def sketch(text: Column | str, width: int, paths: Paths) -> Column:
    """Compute a text's ``sketch`` (a byte per MinHash; empty if it has no words) and initial ``paths`` for all runs."""

    def sketch_chunk(hashes: np.ndarray, counts: np.ndarray) -> pa.StructArray:
        minhashes = compute_minhashes(hashes, counts)
        roots = mix_hash64(
            np.arange(1, paths.runs + 1, dtype=np.uint64)
            + np.uint64(paths.seed % 2**32 << 32)
        )
        rows = np.repeat(np.arange(len(minhashes)), paths.runs)
        buckets = np.tile(roots, len(minhashes))
        for _ in range(_LEVELS_PER_SHUFFLE):
            rows, buckets = paths.descend(rows, buckets, minhashes)
        offsets = np.r_[0, np.cumsum(counts > 0)].astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets * NUM_MINHASHES),
            pa.py_buffer(minhashes.astype(np.uint8).tobytes()),
        ]
        path_lists = pa.ListArray.from_arrays(
            np.searchsorted(rows, offsets).astype(np.int32), buckets.view(np.int64)
        )
        sketches = pa.Array.from_buffers(pa.binary(), len(counts), buffers)
        return pa.StructArray.from_arrays([sketches, path_lists], ["sketch", "paths"])

    @F.arrow_udf("sketch binary, paths array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(*chunk) for chunk in shingle_hashes(texts, width)]
        )

    return sketch_texts(text)


def find_candidate_edges(sets: DataFrame, paths: Paths, task_sets: int) -> DataFrame:
    """Return ``(a, b)`` edges that connect similar rows of ``sets`` (``set_no``, ``sketch``, ``paths``).

    No task receives a bucket with many more than ``task_sets`` sets.
    """
    sketches = sets.select("set_no", "sketch")
    members = sets.select("set_no", F.explode("paths").alias("path"))
    search_inputs, edges = [], []
    while True:
        pivot = F.min_by("set_no", F.xxhash64("path", "set_no")).alias("pivot")
        buckets = materialize(
            members.groupBy("path")
            .agg(F.count("*").alias("size"), pivot)
            .filter("size > 1")
        )
        large_buckets = buckets.filter(F.col("size") > task_sets)
        small_bucket_members = skew_join(
            members, buckets.filter(F.col("size") <= task_sets), ["path"], "left_semi"
        )
        search_inputs.append(small_bucket_members.join(sketches, "set_no"))
        if large_buckets.isEmpty():
            break
        dense, sparse = _split_by_density(members, large_buckets, sketches, paths)
        edges.append(dense.filter("settled").selectExpr("set_no as a", "pivot as b"))
        tiles = in_tiles(dense.withColumn("load", F.lit(2 / task_sets)), "path")
        search_inputs.append(
            tiles.select("set_no", F.col("tile").alias("path"), "sketch")
        )
        members = materialize(_split_buckets(sparse, paths))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "path"):
            set_ids, node_ids = np.unique(
                table["set_no"].to_numpy(), return_inverse=True
            )
            pairs = _find_similar_pairs(
                table["path"].to_numpy().view(np.uint64),
                _sketches_to_matrix(table["sketch"]),
                paths,
            )
            component_ids = set_ids[
                label_components(
                    len(set_ids), *node_ids[np.hstack([np.zeros((2, 0), int), *pairs])]
                )
            ]
            yield pa.record_batch(
                [
                    set_ids[component_ids != set_ids],
                    component_ids[component_ids != set_ids],
                ],
                ["a", "b"],
            )

    partitioned = (
        union_all(*search_inputs)
        .repartition("path")
        .sortWithinPartitions("path", "set_no")
    )
    return union_all(partitioned.mapInArrow(search_partition, "a long, b long"), *edges)


def _shared_token_distribution(similarity: float) -> np.ndarray:
    """Return the binomial probabilities that two sets share 0, 1, ... of their MinHash values."""
    match_counts = np.arange(NUM_MINHASHES + 1)
    coefficients = np.array([math.comb(NUM_MINHASHES, n) for n in match_counts], float)
    return (
        coefficients
        * similarity**match_counts
        * (1 - similarity) ** (NUM_MINHASHES - match_counts)
    )


def _sketches_to_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, NUM_MINHASHES)


def _split_by_density(
    members: DataFrame, buckets: DataFrame, sketches: DataFrame, paths: Paths
) -> list[DataFrame]:
    """Return the members of dense and of sparse ``buckets``. Members that match the pivot are flagged ``settled``."""

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            paths.alike(_sketches_to_matrix(left), _sketches_to_matrix(right))
        )

    pivots = materialize(buckets.join(sketches.toDF("pivot", "pivot_sketch"), "pivot"))
    df = skew_join(members, pivots, ["path"]).join(sketches, "set_no")
    matches_pivot = is_similar("sketch", "pivot_sketch").alias("settled")
    df = materialize(df.select("path", "set_no", "sketch", "pivot", matches_pivot))
    densities = materialize(
        df.groupBy("path").agg(F.avg(F.col("settled").cast("int")).alias("share"))
    )
    df = skew_join(df, densities, ["path"])
    return [
        df.filter(F.col("share") >= _DENSITY_THRESHOLD),
        df.filter(F.col("share") < _DENSITY_THRESHOLD),
    ]


def _split_buckets(members: DataFrame, paths: Paths) -> DataFrame:
    def assign_child_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            buckets = batch["path"].to_numpy().view(np.uint64)
            for _ in range(_LEVELS_PER_SHUFFLE):
                rows, buckets = paths.descend(
                    rows, buckets, _sketches_to_matrix(batch["sketch"])
                )
            yield pa.record_batch(
                [batch["set_no"].take(rows), pa.array(buckets.view(np.int64))],
                ["set_no", "path"],
            )

    return members.select("set_no", "path", "sketch").mapInArrow(
        assign_child_buckets, "set_no long, path long"
    )


def _find_similar_pairs(
    buckets: np.ndarray, sketches: np.ndarray, paths: Paths
) -> Iterator[np.ndarray]:
    """Keep splitting complete buckets in memory, yielding ``(2, n)`` arrays of matching ``sketches`` row indices."""
    rows = np.arange(len(buckets))
    while len(rows):
        order = np.argsort(buckets, kind="stable")
        rows, buckets = rows[order], buckets[order]
        bounds = find_group_boundaries(buckets)
        sizes = np.diff(bounds)
        needs_split = np.repeat(sizes > _SMALL_BUCKET, sizes)
        ends = np.repeat(bounds[1:], sizes)

        positions = np.flatnonzero(~needs_split)
        offset = 1
        while len(positions := positions[positions + offset < ends[positions]]):
            pairs = np.stack([rows[positions], rows[positions + offset]])
            yield pairs[:, paths.alike(*sketches[pairs])]
            offset += 1
        for start in bounds[:-1][sizes > _SMALL_BUCKET]:
            bucket_rows = rows[start : ends[start]]
            bucket_sketches = sketches[bucket_rows]
            if any(
                paths.alike(bucket_sketches, pivot).mean() >= _DENSITY_THRESHOLD
                for pivot in bucket_sketches[:: len(bucket_sketches) // 3]
            ):
                needs_split[start : ends[start]] = False
                yield from (
                    bucket_rows[pairs]
                    for pairs in _find_spanning_pairs(bucket_sketches, paths)
                )
        rows, buckets = paths.descend(rows[needs_split], buckets[needs_split], sketches)


def _find_spanning_pairs(sketches: np.ndarray, paths: Paths) -> Iterator[np.ndarray]:
    """Yield spanning forest edges by comparing each set with all unvisited sets. Near-duplicates take one pass."""
    unvisited, frontier = np.arange(len(sketches)), []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        row = frontier.pop()
        is_match = paths.alike(sketches[unvisited], sketches[row])
        if is_match.any():
            yield np.stack(np.broadcast_arrays(row, unvisited[is_match]))
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
