"""Test that approximate queries stay within their error bounds of the exact results."""

import random
from datetime import timedelta
from itertools import combinations
from unittest.mock import patch

from pyspark.sql import functions as F

from hirelake.queries import collection, history
from hirelake.reports.sketches import candidate_pairs, overlapping_searches
from tests.brute_force import distinct, group_by, key_of
from tests.support import read_rows, collect_rows, table, values


def read_sightings_with_runs(data_dir):
    runs = {row["run_id"]: row for row in read_rows(data_dir, "crawl_runs")}
    return [
        row | runs[row["run_id"]]
        for row in read_rows(data_dir, "listing_runs")
        if row["run_id"] in runs
    ]


def assert_overlaps_found(pairs_df, sets):
    estimates = {
        (a, b): estimate for a, b, estimate in values(pairs_df, *pairs_df.columns)
    }
    exact = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    assert pairs_df.count() == len(estimates)
    assert {
        pair for pair, overlap in exact.items() if overlap >= 0.3
    } <= estimates.keys()
    assert all(
        exact[pair] >= 0.2 and abs(estimate - exact[pair]) <= 0.06
        for pair, estimate in estimates.items()
    )


def test_distinct_listing_estimates(spark, data_dir):
    sightings = read_sightings_with_runs(data_dir)
    weeks = group_by(
        sightings,
        lambda row: row["started_at"].date() - timedelta(row["started_at"].weekday()),
    )
    groups = {("all", None, None): sightings} | {
        ("week", None, week): rows for week, rows in weeks.items()
    }
    groups |= {
        ("search", name, None): rows
        for name, rows in group_by(sightings, "search_name").items()
    }
    estimates = history.approx_distinct_listings(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for *group_key, count, estimate in estimates:
        rows = groups[tuple(group_key)]
        exact = len(set(map(key_of, rows)))
        assert count == len(rows) and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_stored_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored, listed = (
        set(map(key_of, read_rows(data_dir, name)))
        for name in ("raw_postings", "listing_runs")
    )
    probe_results = collect_rows(collection.approx_stored_filter(spark, data_dir))
    positives = {key_of(row) for row in probe_results if row["maybe_stored"]}
    assert len(probe_results) == len(listed) and listed & stored <= positives
    assert len(positives - stored) <= 0.02 * len(listed - stored) + 5


def test_search_overlap(spark, data_dir):
    sets = {
        name: set(map(key_of, rows))
        for name, rows in group_by(
            read_sightings_with_runs(data_dir), "search_name"
        ).items()
    }
    assert_overlaps_found(history.approx_search_overlap(spark, data_dir), sets)


def test_search_overlap_for_sets_far_above_and_below_sketch_size(spark):
    rng = random.Random(0)
    sizes = [1, 2, 3, 4, 9, 40, 900, 1500, 4000] * 5
    starts = [rng.randrange(size) for size in sizes]
    sets = {
        f"s{n}": {-1, *range(start, start + size - 1)}
        for n, (start, size) in enumerate(zip(starts, sizes))
    }
    sightings = [
        {"run_id": n, "job_title": str(key)}
        for n, keys in enumerate(sets.values())
        for key in keys
    ]
    pairs_df = overlapping_searches(
        table(spark, "listing_runs", sightings),
        table(spark, "crawl_runs", enumerate(sets)),
    )
    assert_overlaps_found(pairs_df, sets)


def test_frequent_listings_produce_few_candidate_pairs(spark):
    rng = random.Random(0)
    members = [
        (f"s{n}", key) for n in range(2000) for key in rng.sample(range(600), 30)
    ]
    assert (
        candidate_pairs(table(spark, "search_name string, key long", members)).count()
        < 0.02 * 2000 * 1999 / 2
    )


def test_listing_shared_by_all_searches_produces_few_candidate_pairs(spark):
    key_col = F.when(F.col("id") % 6 == 0, -1).otherwise(F.col("id"))
    members_df = spark.range(6 * 10_000).select(
        F.expr("string(id div 6)").alias("search_name"), key_col.alias("key")
    )
    assert candidate_pairs(members_df, min_overlap=0.25).count() < 2000


def test_pruning_hot_buckets_preserves_overlaps(spark):
    rng = random.Random(0)
    sets = [
        {-1, *rng.sample(range(900), rng.choice([0, 1, 2, 2, 2, 3, 3, 4]))}
        for _ in range(600)
    ]
    rows = [
        {"run_id": n, "job_title": str(key)}
        for n, keys in enumerate(sets)
        for key in keys
    ]
    tables = table(spark, "listing_runs", rows), table(
        spark, "crawl_runs", [(n, f"s{n}") for n in range(len(sets))]
    )
    with patch("hirelake.reports.sketches._CROWD_SIZE", len(sets)):
        unpruned = values(
            overlapping_searches(*tables), "search_a", "search_b", "overlap_estimate"
        )
    assert (
        unpruned
        and values(
            overlapping_searches(*tables), "search_a", "search_b", "overlap_estimate"
        )
        == unpruned
    )


def test_lsh_bands_are_not_shuffled_by_every_task(spark):
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    members_df = spark.range(0, 200 * 64, 1, 64).selectExpr(
        "string(id % 200) as search_name", "id as key"
    )
    bytes_before = get_shuffle_write_bytes()
    candidate_pairs(members_df).count()
    assert get_shuffle_write_bytes() - bytes_before < 200 * 256 * 200


def test_fetch_time_quantiles(spark, data_dir):
    attempts = [
        row
        for row in distinct(read_rows(data_dir, "fetch_attempts"))
        if row["duration_ms"] is not None
    ]
    groups = group_by(attempts, lambda row: (row["started_at"].date(), bool(row["ok"])))
    estimates = collection.approx_fetch_time_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for day, succeeded, count, *quantiles in estimates:
        durations = sorted(row["duration_ms"] for row in groups[day, succeeded])
        assert count == len(durations) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in [
                ms
                for rank, ms in enumerate(durations, 1)
                if abs(rank - q * count) <= 0.005 * count + 1
            ]
