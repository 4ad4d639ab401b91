"""Exact top-k inner product search with norm and direction pruning (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are sorted by norm and split into buckets. For a query whose current k-th best score is t, a
vector can only score higher if its cosine similarity to the query reaches the local threshold
t / (|query| * largest norm in the bucket). If this exceeds 1, the bucket is skipped. A high threshold
bounds each coordinate to an interval; otherwise it gives a minimum norm. The remaining candidates are
verified by computing the inner product.

Spark distributes the buckets in blocks. Each query first searches the block with the largest norms to
get an initial threshold, then searches only the blocks that can still reach it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hirelake.operators.ordered import number_rows
from hirelake.operators.skew import disable_broadcast
from hirelake.sources.scratch import materialize

_FOCUS_COORDINATES = 4
# Relax bounds by this tolerance so that rounding errors never prune a tied vector.
_TOLERANCE = 1e-6
_MAX_SCORE = (1 << 63) - 1


@dataclass(frozen=True)
class BlockingConfig:
    """Per-task sizes: ``block_queries`` queries and ``block_vectors`` vectors, in buckets of ``bucket_vectors``."""

    block_queries: int = 2048
    block_vectors: int = 8192
    bucket_vectors: int = 256


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own: bool = False,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by ascending
    ``vec_id``. With ``skip_own``, vectors with the query's id are excluded. Scores are longs if both
    inputs have integer embeddings (saturating on 64-bit overflow), and doubles otherwise.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Vectors with
    fewer dimensions are zero-padded. Inputs are not deduplicated: each duplicate vector gets its own
    rank, and each duplicate query gets its own results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    element_type = "long" if is_integral else "double"
    vectors = number_rows(
        _with_norm(vectors, element_type),
        [F.desc("length"), "vec_id"],
        "place",
        start=0,
    )
    vectors = vectors.withColumn("block", F.expr(f"place div {blocking.block_vectors}"))
    queries = number_rows(
        _with_norm(queries, element_type), ["vec_id"], "query_no", start=0
    )
    queries = queries.withColumn(
        "query_block", F.expr(f"query_no div {blocking.block_queries}")
    )

    def search(assigned_queries: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Cogroup and search each (query block, vector block) pair in ``block_pairs``."""
        grouped = [
            df.groupBy("query_block", "block")
            for df in (assigned_queries, vectors.join(block_pairs, "block"))
        ]
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(
                lambda left, right: _search_block(
                    left, right, k, skip_own, blocking.bucket_vectors
                ),
                f"query_no long, query_id long, vec_id long, score {element_type}",
            )
        )

    unbounded = queries.withColumns(
        {"block": F.lit(0).cast("long"), "threshold": F.lit(float("-inf"))}
    )
    first_pass = materialize(
        search(
            unbounded, materialize(unbounded.select("query_block", "block").distinct())
        )
    )
    kth_best = F.when(F.count("*") == k, F.min("score").cast("double")).alias(
        "threshold"
    )
    bounded = queries.join(
        first_pass.groupBy("query_no").agg(kth_best), "query_no", "left"
    )
    min_norm = F.greatest(
        F.try_divide("threshold", F.col("length") * (1 + _TOLERANCE)), F.lit(0.0)
    )
    bounded = materialize(
        bounded.withColumn("least_length", min_norm).fillna(float("-inf"), "threshold")
    )
    block_pairs = _find_candidate_blocks(
        bounded, vectors.filter(F.col("place") % blocking.block_vectors == 0)
    )
    # Re-alias the columns to avoid ambiguous references, since the vectors are joined to the same DataFrame.
    active_queries = bounded.join(
        block_pairs.toDF(*block_pairs.columns), "query_block"
    ).filter("longest >= least_length")
    candidates = first_pass.union(
        search(
            active_queries.drop("longest", "least_length"), block_pairs.drop("longest")
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _find_candidate_blocks(queries: DataFrame, first_vectors: DataFrame) -> DataFrame:
    """Return ``(query_block, block, longest)`` for blocks after the first whose largest norm meets a query's minimum.

    Only block ids are joined, so queries are never replicated to blocks they cannot use.
    """
    max_norms = materialize(
        first_vectors.filter("block > 0").selectExpr("block", "length as longest")
    )
    min_norms = queries.groupBy("query_block").agg(
        F.min("least_length").alias("least_length")
    )
    remaining_blocks = F.sequence(
        F.lit(1), F.lit(max(max_norms.count(), 1)).cast("long")
    )
    pairs = disable_broadcast(
        min_norms.withColumn("block", F.explode(remaining_blocks))
    ).join(max_norms, "block")
    return materialize(
        pairs.filter("longest >= least_length").select(
            "query_block", "block", "longest"
        )
    )


def _with_norm(df: DataFrame, element_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    return df.withColumn("length", F.sqrt(squared_norm)).filter(
        F.isnotnull("vec_id") & (F.col("length") < float("inf"))
    )


def _search_block(
    queries: pa.Table, vectors: pa.Table, k: int, skip_own: bool, bucket_size: int
) -> pa.Table:
    """Return each query's top ``k`` vectors in one block, excluding scores below the query's threshold."""
    vectors = vectors.sort_by("place")
    query_matrix, vector_matrix = _to_padded_matrices(queries, vectors)
    query_ids, query_norms, thresholds = (
        queries[name].to_numpy() for name in ("vec_id", "length", "threshold")
    )
    ids = vectors["vec_id"].to_numpy()
    norms = vectors["length"].to_numpy()
    focus_axes = np.argsort(-np.abs(query_matrix.astype(float)), axis=1)[
        :, :_FOCUS_COORDINATES
    ]
    query_angles = _angles(
        np.take_along_axis(query_matrix, focus_axes, axis=1), query_norms
    )
    top_k = _TopKBuffer(thresholds, k, query_matrix.dtype)

    for start in range(0, len(ids) if len(query_matrix) else 0, bucket_size):
        bucket = slice(start, start + bucket_size)
        is_candidate = _candidate_mask(
            top_k.thresholds,
            query_norms,
            focus_axes,
            query_angles,
            vector_matrix[bucket],
            norms[bucket],
        )
        if skip_own:
            is_candidate &= query_ids[:, None] != ids[bucket]
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        scores = _inner_products(
            query_matrix[rows],
            vector_matrix[bucket][columns],
            query_norms.max() * norms[start],
        )
        top_k.offer(rows, ids[bucket][columns], scores, is_candidate[rows][:, columns])

    query_nos = queries["query_no"].to_numpy()[top_k.rows]
    return pa.table(
        {
            "query_no": query_nos,
            "query_id": query_ids[top_k.rows],
            "vec_id": top_k.ids,
            "score": top_k.scores,
        }
    )


def _candidate_mask(
    thresholds: np.ndarray,
    query_norms: np.ndarray,
    focus_axes: np.ndarray,
    query_angles: np.ndarray,
    bucket: np.ndarray,
    norms: np.ndarray,
) -> np.ndarray:
    """Return a mask of the (query, bucket vector) pairs whose inner product could reach the query's threshold."""
    norm_bounds = query_norms * (1 + _TOLERANCE)
    is_candidate = norm_bounds[:, None] * norms >= thresholds[:, None]
    # If a vector is within this angle of the query, their angles to any axis differ by at most the same amount.
    cosines = np.divide(
        thresholds,
        norm_bounds * norms[0],
        out=np.full(len(norm_bounds), -1.0),
        where=norm_bounds * norms[0] > 0,
    )
    max_angles = np.arccos(np.clip(cosines - _TOLERANCE, -1, 1)) + _TOLERANCE
    # Coordinate pruning is only worthwhile once the largest-magnitude coordinate is restricted to one sign.
    prunable = np.flatnonzero(
        is_candidate[:, 0] & (np.abs(query_angles[:, 0] - np.pi / 2) > max_angles)
    )
    if len(prunable):
        vector_angles = _angles(bucket, norms).T
        for axes, axis_angles in zip(focus_axes[prunable].T, query_angles[prunable].T):
            is_candidate[prunable] &= (
                np.abs(vector_angles[axes] - axis_angles[:, None])
                <= max_angles[prunable, None]
            )
    return is_candidate


class _TopKBuffer:
    """Running top ``k`` results for each query in a block, stored as parallel arrays."""

    def __init__(self, thresholds: np.ndarray, k: int, score_type: np.dtype) -> None:
        self.thresholds, self._k = thresholds.copy(), k
        self.rows = np.zeros(0, int)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, score_type)
        self._last_scores = np.zeros(len(thresholds), score_type)
        self._last_ids = np.full(len(thresholds), _MAX_SCORE)

    def offer(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_candidate: np.ndarray,
    ) -> None:
        """Merge the scores selected by ``is_candidate`` into the buffer and raise the thresholds."""
        loses_tie = (scores == self._last_scores[rows, None]) & (
            ids > self._last_ids[rows, None]
        )
        row, column = np.nonzero(
            is_candidate & (scores >= self.thresholds[rows, None]) & ~loses_tie
        )
        rows = np.append(self.rows, rows[row])
        ids = np.append(self.ids, ids[column])
        scores = np.append(self.scores, scores[row, column])
        order = np.lexsort((ids, -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_indices = order[rank < self._k]
        kth_indices = order[rank == self._k - 1]
        self.rows, self.ids, self.scores = (
            rows[top_indices],
            ids[top_indices],
            scores[top_indices],
        )
        self.thresholds[rows[kth_indices]] = self._last_scores[rows[kth_indices]] = (
            scores[kth_indices]
        )
        self._last_ids[rows[kth_indices]] = ids[kth_indices]


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's embeddings to a matrix, zero-padded to a common width."""
    columns = [table["embedding"].combine_chunks() for table in tables]
    sizes = [column.value_lengths().to_numpy() for column in columns]
    width = max(size.max(initial=1) for size in sizes)
    matrices = []
    for column, size in zip(columns, sizes):
        values = column.flatten().to_numpy()
        matrices.append(np.zeros((len(size), width), values.dtype))
        matrices[-1][np.arange(width) < size[:, None]] = values
    return matrices


def _angles(coordinates: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.arccos(
        np.clip(coordinates / np.where(norms > 0, norms, 1)[:, None], -1, 1)
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, score_bound: float
) -> np.ndarray:
    """Compute all inner products. Doubles are faster, and exact for integers while ``score_bound`` is below 2**52."""
    float_scores = queries.astype(float) @ vectors.astype(float).T
    if queries.dtype.kind == "f" or score_bound < 2**52:
        return float_scores.astype(queries.dtype)
    return np.where(
        np.abs(float_scores) < 2**63,
        queries @ vectors.T,
        np.sign(float_scores).astype(int) * _MAX_SCORE,
    )
