import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.packing import (
    BatchingConfig,
    fill_batches,
    find_optimal_boundaries,
    plan_batches,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, read_rows, table, values

SMALL_BATCHING = BatchingConfig(max_length=50, buckets=4, batch_tokens=200)


def padded_size(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def assert_valid_batches(rows, config):
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert (
            all(0 < row.n_tokens <= length for row in batch)
            and length * len(batch) <= config.batch_tokens
        )
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].bucket != batch[0].bucket
        )
        assert is_last_in_bucket or length * (len(batch) + 1) > config.batch_tokens
    histogram = Counter(row.n_tokens for row in rows)
    min_padded_size = padded_size(
        histogram, find_optimal_boundaries(histogram, config.buckets)
    )
    assert sum(row.padded_length for row in rows) == min_padded_size


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, max_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        boundaries
        for n in range(max_buckets)
        for boundaries in combinations(shorter_lengths, n)
    )
    min_padded_size = min(
        padded_size(histogram, [*boundaries, max_length]) for boundaries in candidates
    )
    actual = find_optimal_boundaries(histogram, max_buckets)
    assert (
        len(actual) <= max_buckets and padded_size(histogram, actual) == min_padded_size
    )


def test_plan_assigns_each_token_once_for_edge_case_rows(spark):
    rng = random.Random(0)
    rows = (
        [(n, rng.randint(1, 120)) for n in range(200)]
        + [(300, 7)] * 25_000
        + [(None, 50), (301, 5001)]
    )
    docs = table(spark, "doc_id long, n_tokens long", [*rows, (400, 0), (401, None)])
    plan = plan_batches(
        with_conflicting_columns(docs, "length", "copies", "bucket", "place"),
        SMALL_BATCHING,
    )
    assigned_rows = plan.dropna(subset="batch_id").collect()
    expected = Counter(
        (n, start, min(50, size - start))
        for n, size in rows
        for start in range(0, size, 50)
    )
    assert Counter(row[:3] for row in assigned_rows) == expected
    assert_valid_batches(assigned_rows, SMALL_BATCHING)
    assert values(plan.filter(F.isnull("batch_id")), "doc_id", "n_tokens") == [
        (400, 0),
        (401, 0),
    ]
    assert_same_rows(plan_batches(docs.repartition(5), SMALL_BATCHING), plan)
    assert plan_batches(docs.limit(0)).count() == 0


def test_fill_batches_preserves_all_tokens(spark):
    rows = [
        (n or None, list(range(1000 * n + 1, 1000 * n + 9 * n + 2))) for n in range(15)
    ]
    tokenized = table(spark, "doc_id long, token_ids array<int>", rows + rows[:2])
    plan = plan_batches(
        tokenized.withColumn("n_tokens", F.size("token_ids")), SMALL_BATCHING
    )
    batches = fill_batches(plan, tokenized, pad_id=0).collect()
    assert all(len(set(map(len, batch.input_ids))) == 1 for batch in batches)
    actual = [
        token
        for batch in batches
        for ids, n in zip(batch.input_ids, batch.lengths)
        for token in ids[:n]
    ]
    assert sorted(actual) == sorted(
        token for _, ids in rows + rows[:2] for token in ids
    )


def test_rejects_batch_tokens_below_max_length():
    with pytest.raises(ValueError):
        BatchingConfig(max_length=100, batch_tokens=99)


def test_sample_corpus_produces_valid_batches(spark, sample_dir, plain_ids):
    plan = queries.length_bucket_batches(spark, sample_dir)
    assert_valid_batches(plan.collect(), BatchingConfig())
    expected = {
        row["doc_id"]: len(plain_ids(row["text"])) + 1
        for row in read_rows(sample_dir, "documents")
    }
    assert dict(plan.groupBy("doc_id").sum("n_tokens").collect()) == expected
