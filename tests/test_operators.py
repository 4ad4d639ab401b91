"""Test the generic operators against brute force, covering the code paths for both small and large, skewed tables."""

import random
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelake.operators import ordered
from hirelake.operators.bloom import (
    build_bloom_filter,
    prefilter_by_keys,
    probe_bloom_filter,
)
from hirelake.operators.components import connected_components
from hirelake.operators.edit_join import edit_distance_join
from hirelake.operators.keyed import first_per_key, first_per_new_key, join_on
from hirelake.operators.quantiles import exact_quantiles
from hirelake.operators.skew import (
    skew_join,
    hot_keys,
    repeat_rows,
    deduplicate_locally,
)
from hirelake.settings import BROADCAST_BYTES
from tests.support import assert_same_rows, session_settings, table, values


def skewed_rows(spark, num_rows=400):
    rng = random.Random(0)
    keys = rng.choices(
        ["hot", None, *"abcdefghijklmnopqrstuvwxyz"], [20, 10, *[1] * 26], k=num_rows
    )
    rows = [
        (key, n, rng.choice([None, rng.randrange(50)])) for n, key in enumerate(keys)
    ]
    return table(spark, "key string, n long, value long", rows)


def largest_partition_share(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_first_per_key_orders_numerically_and_is_null_safe(spark):
    rows = [
        ("A", 10, "late"),
        ("A", 2, None),
        ("a", 3, "x"),
        (None, 5, "y"),
        (None, 4, "z"),
    ]
    rows = table(spark, "key string, run long, link string", rows)
    assert values(first_per_key(rows, ["key"], ["run"]), "run", "link") == [
        (2, None),
        (3, "x"),
        (4, "z"),
    ]
    existing_keys_df = table(
        spark, "key string", [(None,), (None,), ("A",), ("other",)]
    )
    assert values(
        first_per_new_key(rows, existing_keys_df, ["key"], ["run"]), "key"
    ) == ["a"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, nulls_match):
    df = skewed_rows(spark)
    lookup_df = table(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)],
    )
    expected_df = (
        join_on(df, lookup_df, ["key"], how)
        if nulls_match
        else df.join(lookup_df, "key", how)
    )
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how, nulls_match=nulls_match), expected_df
    )


def test_hot_keys_returns_only_frequent_keys(spark, as_if_large):
    df = skewed_rows(spark)
    assert set(
        values(df.filter(F.xxhash64("key").isin(*hot_keys(df, ["key"]))), "key")
    ) == {"hot", None}
    assert hot_keys(df, ["n"]) == {}


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    spark.range(2_000_000).select(F.lit("hot").alias("key")).write.parquet(
        str(tmp_path / "log")
    )
    assert list(
        hot_keys(spark.read.parquet(str(tmp_path / "log")), ["key"]).values()
    ) == [1.0]


def test_prefilter_handles_large_key_set_without_shuffle(spark):
    df = spark.range(0, 6_000_000, 1, 7)
    keys_df = spark.range(0, 6_000_000, 4)
    filtered_df = prefilter_by_keys(
        df.withColumn("read_by", F.spark_partition_id()), keys_df, ["id"]
    )
    flags_df = filtered_df.select(
        (F.col("id") % 4 == 0).alias("wanted"),
        F.col("read_by") == F.spark_partition_id(),
    )
    counts = {
        (row[0], row[1]): row[2]
        for row in flags_df.groupBy(flags_df.columns).count().collect()
    }
    assert counts.pop((True, True)) == 1_500_000
    assert counts.pop((False, True), 0) < 45_000 and not counts


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(spark):
    with session_settings(spark, {BROADCAST_BYTES: "512"}):
        matched_ids = set(
            values(
                prefilter_by_keys(spark.range(10_000), spark.range(1000), ["id"]), "id"
            )
        )
    assert set(range(1000)) < matched_ids and len(matched_ids) < 4000


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    assert (
        largest_partition_share(skew_join(df, spark.range(20_000).toDF("key"), ["key"]))
        < 0.25
    )
    numbered_df = ordered.with_window_columns(
        df, ["key"], ["id"], {"place": ordered.row_no()}
    )
    assert largest_partition_share(numbered_df.filter("place > 0")) < 0.25


def test_small_skewed_table_is_not_broadcast_to_large_lookup(spark, as_if_large):
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") * 50)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000000"}):
        assert (
            largest_partition_share(
                skew_join(df, spark.range(1_000_000).toDF("key"), ["key"])
            )
            < 0.25
        )


@pytest.mark.parametrize("group_by", [["key"], []])
def test_window_columns_match_native_window_functions(spark, either_size, group_by):
    df = skewed_rows(spark)
    first_step = {
        "place": ordered.row_no(),
        "low": ordered.running_min("value"),
        "high": ordered.running_max("value"),
        "total": ordered.group_sum("n"),
        "before": ordered.lag_value("value"),
        "after": ordered.lead_value("value"),
    }
    actual_df = ordered.with_window_columns(
        df,
        group_by,
        ["n"],
        first_step,
        {"gaps": ordered.running_sum(F.isnull("before"))},
    )
    window = Window.partitionBy(*group_by).orderBy("n")
    expected_df = df.withColumns(
        {
            "place": F.row_number().over(window),
            "low": F.min("value").over(window),
            "high": F.max("value").over(window),
            "total": F.sum("n").over(Window.partitionBy(*group_by)),
            "before": F.lag("value").over(window),
            "after": F.lead("value").over(window),
        }
    )
    assert_same_rows(
        actual_df,
        expected_df.withColumn("gaps", F.count_if(F.isnull("before")).over(window)),
    )


def test_row_numbers_are_consecutive_and_in_order(spark, either_size):
    df = skewed_rows(spark).select("key")
    numbered_df = ordered.number_rows(df, [F.asc_nulls_last("key")], "no", start=2**40)
    assert values(numbered_df, "no", "key") == list(enumerate(values(df, "key"), 2**40))
    assert ordered.number_rows(df.limit(0), ["key"], "no").count() == 0


def test_deduplicate_locally_removes_duplicates_within_each_partition(spark):
    df = spark.range(0, 3000, 1, 2).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("value")
    )
    assert values(deduplicate_locally(df), "value") == [1, 1, 2, 2, None, None]


def test_repeat_rows_inverts_group_by_count(spark):
    counts = [("a", 1), ("b", 10), ("c", 11), (None, 35)]
    repeated_df = repeat_rows(
        table(spark, "key string, times long", [*counts, ("none", 0)]),
        "times",
        chunk_rows=10,
    )
    assert values(repeated_df.groupBy("key").count(), "key", "count") == counts


def test_exact_quantiles_interpolate_like_numpy(spark, either_size):
    df = skewed_rows(spark)
    pairs = values(df.dropna(subset="value"), "key", "value")
    groups = {
        key: [value for row_key, value in pairs if row_key == key] for key, _ in pairs
    }
    quantiles = {"lowest": 0.0, "third": 0.3, "median": 0.5, "highest": 1.0}
    expected = [
        {
            "key": key,
            "count": len(group),
            **{name: float(np.quantile(group, q)) for name, q in quantiles.items()},
        }
        for key, group in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", **quantiles), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark, either_size):
    nodes = random.Random(0).sample(range(10_000), 262)
    chain = nodes[:160]
    star = nodes[160:260]
    pair = nodes[260:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
    ]
    components_df = connected_components(table(spark, "a long, b long", edges))
    groups = dict(
        components_df.groupBy("group")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(groups.values()) == sorted(map(sorted, (chain, star, pair)))
    assert all(group in members for group, members in groups.items())


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    components_df = connected_components(
        spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert (
        components_df.count() == 41
        and components_df.select("group").distinct().count() == 1
    )


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("anchored", [False, True])
def test_edit_distance_join_returns_exactly_the_pairs_within_two_edits(
    spark, either_size, anchored
):
    rng = random.Random(0)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "B", "🚀", "\0"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    # The first two blocks are large enough to be joined on deletion variants; the others are joined on segments.
    seeds = [(None, "Data Analyst")] * 220 + [("short", "ab")] * 60
    seeds += [("long", "ä" * 60 + "Senior Analyst | " * 5)] * 9
    seeds += [
        (f"block {n}", "Senior Reporting Analyst"[: 15 + n % 9])
        for n in range(40)
        for _ in range(6)
    ]
    rows = [
        (block, text, len(text) % 2 == 0)
        for block, text in {(block, add_typos(seed)) for block, seed in seeds}
    ]
    expected = [
        {
            "block": a[0],
            "text_a": min(a[1], b[1]),
            "text_b": max(a[1], b[1]),
            "edits": edits,
        }
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
        and (a[2] or b[2] or not anchored)
        and (edits := edit_distance(a[1], b[1])) <= 2
    ]
    df = table(
        spark,
        "block string, text string, even boolean",
        [*rows, *rows[:9], ("short", None, True)],
    )
    assert_same_rows(
        edit_distance_join(df, ["block"], "text", F.col("even") if anchored else None),
        expected,
    )


def test_edit_distance_join_is_exact_for_short_strings_without_python_udfs(spark):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("a🚀", repeat=length)
    ]
    expected = [
        (*sorted(pair), edits)
        for pair in combinations(texts, 2)
        if (edits := edit_distance(*pair)) <= 2
    ]
    pairs_df = edit_distance_join(
        table(spark, "text string", [(text,) for text in texts]), [], "text"
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)
    assert "EvalPython" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_edit_distance_join_does_not_truncate_long_strings(spark):
    middle = " ".join(map(str, range(100_000)))
    df = table(
        spark,
        "text string",
        [
            (f"{prefix}{middle}{suffix}",)
            for prefix, suffix in ("ax", "by", ("ccc", "x"))
        ],
    )
    assert values(
        edit_distance_join(df, [], "text"), F.left("text_b", F.lit(1)), "edits"
    ) == [("b", 2)]


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.range(1).withColumn("times", F.lit(1_000_000)), "times"
    )
    partition_sizes = values(
        repeated_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 300_000


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    keys_df = spark.range(200_000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 9).alias("a"), "id"
    )
    build_bloom_filter(keys_df.filter("id < 100000"), ["a", "id"]).write.parquet(
        str(tmp_path / "filter")
    )
    probed_df = probe_bloom_filter(
        keys_df, ["a", "id"], spark.read.parquet(str(tmp_path / "filter")), "maybe"
    )
    hits = dict(
        probed_df.groupBy(F.col("id") < 100_000).agg(F.count_if("maybe")).collect()
    )
    assert hits[True] == 100_000 and hits[False] < 1_000
    assert (
        sum(path.stat().st_size for path in (tmp_path / "filter").iterdir())
        < 2.5 * 100_000
    )
