import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.corpus import replicate_rows
from hirelake.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_sources,
    allocate_sainte_lague,
)
from tests.llm.support import with_conflicting_columns, split_words
from tests.support import assert_same_rows, read_rows, table, values

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def redistribute_excess(total, weights, limits):
    """Compute reference targets by iteratively redistributing the excess from capped sources."""
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        targets = {
            s: Fraction(total - sum(capped.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        if not (
            over_limit := {
                source: limits[source]
                for source in targets
                if targets[source] > limits[source]
            }
        ):
            return capped | targets
        capped |= over_limit
    return capped


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng = random.Random(0)
    votes = [rng.randint(0, 200) / 4 for _ in range(300)] + [0.0, 0.25, 0.5, 25_000.0]
    quotients = [
        (-Fraction(v) / (2 * n + 1), party, n)
        for party, v in enumerate(votes)
        for n in range(int(v) + 3)
    ]
    expected = [
        (seat, party, n)
        for seat, (quotient, party, n) in enumerate(sorted(quotients))
        if -quotient >= 0.5
    ]
    seats_df = allocate_sainte_lague(
        table(spark, "source_no long, votes double", list(enumerate(votes)))
    )
    assert values(seats_df, "seat", "source_no", "block") == expected


@settings(max_examples=15, deadline=None)
@given(
    st.integers(0, 500),
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 100)), max_size=7),
)
@example(100, [(1, 0), (1, 24), (1, 25), (1, 26), (1, 90)])
@example(60, [(1, 10), (2, 20), (3, 30)])
@example(500, [(5, 1), (2, 0), (1, 7)])
def test_capped_targets_match_iterative_redistribution(spark, total, sources):
    weights, limits = (
        {n: source[field] for n, source in enumerate(sources)} for field in (0, 1)
    )
    sources_df = table(
        spark,
        "n long, weight long, supply long",
        [(n, *source) for n, source in enumerate(sources)],
    )
    expected = {
        n: float(target)
        for n, target in redistribute_excess(total, weights, limits).items()
    }
    assert (
        dict(allocate_capped_targets(sources_df, total).select("n", "target").collect())
        == expected
    )


def test_hot_source_blocks_are_distributed_across_partitions(spark):
    blocks = replicate_rows(
        spark.range(1).withColumn("seats", F.lit(1_000_000)), "seats", "block"
    )
    partition_counts = values(blocks.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_counts) == 1_000_000 and max(partition_counts) < 300_000


def test_supports_high_cardinality_sources(spark):
    docs = spark.range(780_000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, null, 'site' || id) as source", "4 as size"
    )
    mix = mix_sources(docs, F.col("source_size"), MixConfig(budget=0.5, block_size=2))
    sampled_sizes = mix.documents.groupBy("source", "target").agg(
        F.sum("taken").alias("taken")
    )
    actual = values(
        sampled_sizes.groupBy("target", "taken").count(), "target", "taken", "count"
    )
    assert actual == [(2, 2, 520_000), (520_000, 520_000, 1)]


def test_rejects_invalid_config_and_negative_weights(spark):
    for invalid_kwargs in (
        {"budget": -1},
        {"max_epochs": 0},
        {"block_size": 0},
        {"shard_blocks": 0},
    ):
        with pytest.raises(ValueError, match="cannot be"):
            MixConfig(**invalid_kwargs)
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, DOC_SIZES_SCHEMA, [(1, "a", 5)]), {"a": -1})


def test_blocks_quotas_and_spans_are_consistent(spark, either_size):
    rng = random.Random(0)
    weights = {"hot": 1, "a": 3, "tiny": 2, None: 1, "absent": 9}
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "hot", "a", None, "unweighted"]),
            rng.randint(1, 90),
        )
        for n in range(400)
    ]
    rows += [
        (400, "tiny", 3),
        (401, "a", 5000),
        (402, "a", 0),
        (403, "a", None),
        (None, "a", 9),
    ]
    rows += [(404, "hot", 7)] * 30
    docs = with_conflicting_columns(
        table(spark, DOC_SIZES_SCHEMA, rows), "row", "taken", "block", "first"
    )
    config = MixConfig(budget=1.2, max_epochs=2, block_size=64, shard_blocks=20)
    mix = mix_sources(docs, weights, config)

    for source, size, target, taken in (
        mix.documents.groupBy("source", "source_size", "target").sum("taken").collect()
    ):
        assert abs(taken - target) <= 32 and (taken == target or target < 2 * size)
        assert (target == 0) == (source == "unweighted")
    assert (
        mix.documents.count() == len(rows)
        and mix.documents.filter("taken > 2 * size").isEmpty()
    )
    assert mix.documents.filter("try_mod(taken, size) > 0").count() <= 3

    blocks = mix.spans.groupBy("shard", "source", "block").sum("length")
    assert blocks.filter("`sum(length)` != 64").count() <= 2
    assert values(
        blocks.groupBy("shard", "source").count(), "shard", "source", "count"
    ) == values(mix.quotas, "shard", "source", "blocks")
    quotas = mix.quotas.collect()
    total = sum(row.blocks for row in quotas)
    for row in (row for row in quotas if row.shard < total // 20):
        assert (
            abs(
                row.blocks
                - 20
                * sum(other.blocks for other in quotas if other.source == row.source)
                / total
            )
            < 2
        )

    assert_same_rows(mix_sources(docs.repartition(7), weights, config).spans, mix.spans)
    reseeded = mix_sources(docs, weights, MixConfig(1.2, 2, 64, 20, seed=1))
    assert values(reseeded.documents, "doc_id", "taken") != values(
        mix.documents, "doc_id", "taken"
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "no words"])
def test_empty_corpus_produces_empty_mix(spark, rows):
    mix = mix_sources(table(spark, DOC_SIZES_SCHEMA, rows), {None: 1})
    assert (
        values(mix.documents, "taken") == [0] * len(rows)
        and mix.spans.isEmpty()
        and mix.quotas.isEmpty()
    )


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = redistribute_excess(
        Fraction(3, 2) * sizes.total(),
        weights,
        {source: 2 * size for source, size in sizes.items()},
    )
    mixed = {row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()}
    for doc in docs:
        row, source = mixed[doc["doc_id"]], doc["source"]
        assert row[1:4] == (
            len(split_words(doc["text"])),
            sizes[source],
            float(targets[source]),
        )
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) < 0.005 * target
        for source, target in targets.items()
    )
