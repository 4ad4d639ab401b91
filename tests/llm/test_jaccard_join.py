import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelake.llm import chosen_path, jaccard_join, queries
from hirelake.llm.chosen_path import Paths
from hirelake.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hirelake.llm.shingles import compute_minhashes, shingle_sets, pairwise_jaccard
from hirelake.llm.tiles import in_tiles
from tests.llm.support import (
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_rows, values

# These send small inputs through several rounds of splitting and through many tiles.
SMALL_TASK_RULES = JaccardJoinConfig(task_sets=30, block_sets=8)


def shingles(text):
    found = split_words((text or "").lower())
    return {
        tuple(found[start : start + 5])
        for start in range(max(len(found) - 4, bool(found)))
    }


def brute_force(texts):
    """``(doc_id, class_id, n_links, class_size)`` for texts that are numbered from 0."""
    sets, links, classes = (
        list(map(shingles, texts)),
        Counter(),
        list(range(len(texts))),
    )
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 5 * common >= 4 * (len(sets[a]) + len(sets[b]) - common):
            links.update((a, b))
            low, high = sorted((classes[a], classes[b]))
            classes = [low if found == high else found for found in classes]
    return [
        (n, found, links[n], classes.count(found)) for n, found in enumerate(classes)
    ]


def summary(classes):
    return values(classes, "doc_id", "class_id", "n_links", "class_size")


@pytest.fixture(scope="module")
def crowded():
    """Large groups of exact, close and borderline copies, a chain, and texts that only share a passage."""
    texts = [prose(200, 1)] * 40 + [
        replace_random_words(prose(400, 2), 1, seed) for seed in range(60)
    ]
    texts += [
        replace_random_words(prose(150, 3), 1 + seed % 5, seed) for seed in range(80)
    ]
    texts += [
        " ".join(prose(400, 4).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += [f"{prose(100, 5)} {prose(45, 100 + seed)}" for seed in range(120)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "rules",
    [JaccardJoinConfig(), SMALL_TASK_RULES],
    ids=["within tasks", "across tasks"],
)
def test_classes_and_link_counts_equal_brute_force(spark, crowded, rules):
    assert summary(
        cluster_near_duplicates(documents(spark, crowded), rules)
    ) == brute_force(crowded)


def test_one_document_of_each_class_stays(spark, crowded):
    docs = documents(spark, crowded)
    kept = drop_near_duplicates(docs.union(docs), JaccardJoinConfig(block_sets=8))
    assert values(kept, "doc_id", "text") == [
        (n, crowded[n]) for n, first, *_ in brute_force(crowded) if n == first
    ]


def test_a_large_group_of_near_copies_is_linked_without_comparing_its_pairs(
    spark, monkeypatch
):
    compared = []

    def counting_tiles(members, group):
        tiles = in_tiles(members, group)
        compared.append(tiles.count())
        return tiles

    for module in (chosen_path, jaccard_join):
        monkeypatch.setattr(module, "in_tiles", counting_tiles)
    original = prose(300, 1)
    docs = documents(
        spark, [replace_random_words(original, 2, seed) for seed in range(3000)]
    )
    assert summary(cluster_near_duplicates(docs, JaccardJoinConfig(task_sets=500))) == [
        (n, 0, 2999, 3000) for n in range(3000)
    ]
    assert compared[-1] == 0 and sum(compared) < 5 * 3000


def test_odd_rows(spark):
    numbers = [str(n) for n in range(15)]
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "One ",
        "one two",
        "a b c d e",
        "A\tb\nc  d e",
        prose(50_000, 9),
    ]
    texts += [
        replace_random_words(texts[-1], 200, 0),
        " ".join(numbers[:12]),
        " ".join(numbers[:14]),
        " ".join(numbers[3:]),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (50, "no id"),
        (51, "same row"),
        (51, "same row"),
        (51, "other text"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "digest", "sketch", "class_id"
    )
    found = cluster_near_duplicates(docs, keep=["doc_id", "class_id", "sketch"])
    extra = [
        (50, 50, 1, 2),
        (51, 51, 0, 1),
        (51, 51, 1, 2),
        (51, 51, 1, 2),
        (None, 50, 1, 2),
    ]
    assert summary(found) == brute_force(texts) + extra
    assert values(
        found.filter("is_first and (doc_id >= 50 or doc_id is null)"), "doc_id"
    ) == [50, 51, 51]


@pytest.mark.parametrize("texts", [[], [None], ["alone"]])
def test_nothing_to_link(spark, texts):
    assert summary(cluster_near_duplicates(documents(spark, texts))) == brute_force(
        texts
    )


def test_sample_corpus_equals_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert summary(queries.duplicate_classes(spark, sample_dir)) == brute_force(texts)


def test_similarities_are_exact():
    texts = [
        replace_random_words(prose(6000, 1), edits, edits) for edits in (0, 30, 400)
    ] + ["a a a a a a a", "a a a a a"]
    sets = list(map(shingles, texts))
    expected = [[len(a & b) / len(a | b) * (a is not b) for a in sets] for b in sets]
    assert pairwise_jaccard(list(shingle_sets(pa.array(texts), 5))).tolist() == expected


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_pairs_at_the_threshold_are_found_as_often_as_promised(recall):
    rng = np.random.default_rng(0)
    pairs = 1500
    paths = Paths.for_recall(0.8, recall)
    sizes = (35, (pairs, 45), (2 * pairs, 10))
    passage, shared, own = (
        rng.integers(2**63, size=size, dtype=np.uint64) for size in sizes
    )
    sets = np.hstack(
        [np.tile(passage, (2 * pairs, 1)), np.repeat(shared, 2, axis=0), own]
    )
    sketches = np.tile(
        compute_minhashes(sets.ravel(), np.full(2 * pairs, 90)).astype(np.uint8),
        (paths.runs, 1),
    )
    roots = np.repeat(np.arange(paths.runs, dtype=np.uint64), 2 * pairs)
    found = (
        np.hstack(list(chosen_path._find_similar_pairs(roots, sketches, paths)))
        % (2 * pairs)
        // 2
    )
    assert (found[0] == found[1]).all() and len(set(found[0])) >= recall * pairs
    assert paths.runs < Paths.for_recall(0.8, 0.9999).runs


def test_members_meet_exactly_once_unless_both_are_settled(spark):
    members = spark.range(60).selectExpr(
        "id as set_no", "id % 2 as group", "id % 3 = 0 as settled"
    )
    tiles = defaultdict(list)
    for row in (
        in_tiles(members.withColumn("load", F.lit(0.2)), "group")
        .orderBy("set_no")
        .collect()
    ):
        tiles[row.tile].append(row)
    met = [
        (a.set_no, b.set_no)
        for rows in tiles.values()
        for a, b in combinations(rows, 2)
        if a.side == -b.side
    ]
    assert sorted(met) == [
        (a, b)
        for a, b in combinations(range(60), 2)
        if a % 2 == b % 2 and (a % 3 or b % 3)
    ]
    assert max(map(len, tiles.values())) < 20
