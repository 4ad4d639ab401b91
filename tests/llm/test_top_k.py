import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelake.llm import queries, top_k
from hirelake.llm.top_k import BlockingConfig, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, read_rows, table, values

SMALL_BLOCKING = BlockingConfig(block_queries=16, block_vectors=100, bucket_vectors=12)
NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_VECTORS = [
    (0, [0.5, -0.5]),
    (20, None),
    (40, [None, 1.0]),
    (60, [NAN, 1.0]),
    (80, [INFINITY, 1.0]),
    (100, [0.0, 0.0]),
]
EDGE_CASE_VECTORS += [(None, [1.0, 1.0]), (1, []), (2, [1.0]), (3, [-1.0, 0.3, 9.0])]
EDGE_CASE_VECTORS += [(4, [0.5, -0.5]), (4, [0.5, -0.5]), (0, [0.5, -0.5])]


def brute_force(query_rows, corpus_rows, k, skip_own):
    results = []
    for query_id, query in query_rows:
        candidates = [
            (n, vector) for n, vector in corpus_rows if not skip_own or n != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def generate_vectors(distribution):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(450, 3 if distribution == "few dimensions" else 12)) * 20
    if distribution == "skewed lengths":
        vectors *= rng.lognormal(sigma=1.5, size=(450, 1))
    if distribution == "ties":
        vectors = np.where(np.arange(450)[:, None] % 3 == 0, 2, vectors // 30)
    if distribution == "huge":
        vectors *= 5e6
    return list(enumerate(vectors.astype(int).tolist()))


@pytest.mark.parametrize(
    "shape", ["even", "few dimensions", "skewed lengths", "ties", "huge"]
)
def test_search_matches_brute_force(spark, shape):
    rows = generate_vectors(shape)
    vectors = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<long>", rows),
        "length",
        "block",
        "score",
    )
    actual = top_inner_products(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        5,
        skip_own=True,
        blocking=SMALL_BLOCKING,
    )
    assert values(actual, *actual.columns) == brute_force(
        rows[::10], rows, 5, skip_own=True
    )


def test_handles_negative_fractional_scores_and_k_above_block_size(spark):
    corpus_rows = [
        (n, [abs(x) / 4 + 1 for x in vector]) for n, vector in generate_vectors("even")
    ]
    query_rows = [(n, [-x for x in vector]) for n, vector in corpus_rows[:3]]
    tables = [
        table(spark, "vec_id long, embedding array<double>", rows)
        for rows in (query_rows, corpus_rows)
    ]
    for k in (3, 130):
        actual = top_inner_products(*tables, k, blocking=SMALL_BLOCKING)
        assert values(actual, *actual.columns) == brute_force(
            query_rows, corpus_rows, k, skip_own=False
        )


def test_local_threshold_selects_pruning_strategy():
    bucket = np.array([[10.0, 0.0], [0.0, 10.0], [-10.0, 0.0], [2.0, 0.0]])
    thresholds = np.array([101.0, 90.0, -5.0])
    query_norms = np.full(3, 10.0)
    focus_coords = np.zeros((3, 1), int)
    angles = np.zeros((3, 1))
    mask = top_k._candidate_mask(
        thresholds,
        query_norms,
        focus_coords,
        angles,
        bucket,
        np.linalg.norm(bucket, axis=1),
    )
    assert mask.tolist() == [[False] * 4, [True, False, False, False], [True] * 4]


@pytest.mark.parametrize(
    "rows", ["sample", EDGE_CASE_VECTORS, []], ids=["sample", "odd", "empty"]
)
def test_nearest_vectors_match_reference_sql(spark, sample_dir, tmp_path, rows):
    rows = (
        read_rows(sample_dir, "embeddings")
        if rows == "sample"
        else [{"vec_id": n, "embedding": v} for n, v in rows]
    )
    embeddings = pa.Table.from_pylist(
        rows, pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = pa.table(duckdb.sql(queries.NEAREST_VECTORS_SQL)).to_pylist()
    assert_same_rows(queries.nearest_vectors(spark, str(tmp_path)), expected)
