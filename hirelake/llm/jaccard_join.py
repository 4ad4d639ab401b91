"""Self-join documents on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed into one shingle set. Chosen Path search then builds candidate groups,
and links are verified by exact similarity within each group. Tasks return counts and spanning edges
instead of all pairs, so output size is never quadratic in group size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import find_group_boundaries, rebatch_by_key
from hirelake.llm.chosen_path import Paths, find_candidate_edges, sketch
from hirelake.llm.corpus import digest, select_rows_by_key, with_row_key
from hirelake.llm.shingles import shingle_sets, pairwise_jaccard
from hirelake.llm.tiles import in_tiles, label_components
from hirelake.operators.bloom import prefilter_by_keys
from hirelake.operators.components import connected_components
from hirelake.operators.keyed import union_all
from hirelake.operators.skew import skew_join, repartition_small_input
from hirelake.sources.scratch import keeps_only_result, materialize

_ROUNDING_TOLERANCE = 1e-12
_CENTROID_SAMPLE_SIZE = 7


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking documents whose ``shingle_words``-word shingle sets have similarity >= ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``, and more similar pairs with much higher probability. The size limits bound task memory
    without affecting recall: a task holds one bucket of ``task_sets`` sketches, or two blocks of about
    ``block_sets`` texts or ``block_bytes`` bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    seed: int = 0
    task_sets: int = 4096
    block_sets: int = 256
    block_bytes: int = 4 << 20


def cluster_near_duplicates(
    docs: DataFrame,
    rules: JaccardJoinConfig = JaccardJoinConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and cluster assignment for each row of ``docs`` (``doc_id``, ``text``).

    * ``class_id``: the minimum ``doc_id`` in the connected component; ``class_size`` is its row count.
    * ``n_links``: the number of other rows linked to this one, including exact duplicates.
    * ``is_first``: true for exactly one row per cluster, whose ``doc_id`` equals the ``class_id``.

    Matching ignores case and whitespace differences. A text shorter than one shingle is treated as a
    single shingle. Texts that are null or have no words are never linked. Repeated rows count as exact
    duplicates, and null ids sort last. Output columns replace ``keep`` columns of the same name.
    """
    clustered = _cluster_documents(docs, keep, rules, count_links=True)
    added_cols = ["class_id", "n_links", "class_size", "is_first"]
    return clustered.select(
        *[
            F.col("row")[name].alias(name)
            for name in keep
            if name.lower() not in added_cols
        ],
        *added_cols,
    )


def drop_near_duplicates(
    docs: DataFrame, rules: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return the first document of each :func:`cluster_near_duplicates` cluster, with the documents table schema."""
    representatives = _cluster_documents(
        with_row_key(docs), ["row_key"], rules, count_links=False
    ).filter("is_first")
    return select_rows_by_key(
        docs, representatives.select("row.row_key", F.lit(1).alias("times"))
    )


@keeps_only_result
def _cluster_documents(
    docs: DataFrame, keep: Sequence[str], rules: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Disabling ``count_links`` omits ``n_links`` and yields the same clusters with fewer comparisons.
    """
    paths = Paths.for_recall(rules.threshold, rules.recall, rules.seed)
    docs = docs.select(F.struct(*keep).alias("row"), "doc_id", "text")
    sketched = repartition_small_input(docs).withColumns(
        {"digest": digest("text"), "text": sketch("text", rules.shingle_words, paths)}
    )
    rows = materialize(
        sketched.select(
            "*", "text.*", F.monotonically_increasing_id().alias("row_no")
        ).drop("text")
    )

    sort_key = F.struct(
        F.isnull("doc_id"), "doc_id", "digest", F.xxhash64("row"), "row_no"
    )
    by_digest = rows.filter(F.length("sketch") > 0).groupBy("digest", "sketch", "paths")
    sets = by_digest.agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
    sets = materialize(sets.withColumn("set_no", F.col("first.row_no")))

    candidate_groups = connected_components(
        find_candidate_edges(sets, paths, rules.task_sets)
    ).toDF("set_no", "group")
    candidates = materialize(
        candidate_groups.join(sets, "set_no").select(
            "set_no", "group", "copies", "digest", "first.doc_id"
        )
    )
    texts = (
        prefilter_by_keys(docs, candidates, ["doc_id"])
        .select(digest("text").alias("digest"), "text")
        .distinct()
    )
    links = _verify_candidates(
        materialize(candidates.join(texts, "digest").drop("digest", "doc_id")),
        rules,
        count_links,
    )

    clusters = connected_components(
        links.select("set_no", "linked_to").toDF("a", "b")
    ).toDF("set_no", "class_no")
    set_attributes = union_all(
        sets.select("set_no", "digest", "copies", "first"),
        clusters,
        links.select("set_no", "links"),
    )
    attribute_aggs = [
        F.max(name).alias(name) for name in ("digest", "copies", "first", "class_no")
    ]
    linked_sets = (
        set_attributes.groupBy("set_no")
        .agg(*attribute_aggs, F.sum("links").alias("links"))
        .filter("copies > 1 or links > 0")
    )
    linked_sets = materialize(
        linked_sets.withColumn("class_no", F.coalesce("class_no", "set_no"))
    )
    representatives = linked_sets.groupBy("class_no").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = skew_join(linked_sets, representatives, ["class_no"])
    clustered = skew_join(
        rows.drop("sketch", "paths"), clusters_by_digest, ["digest"], "left"
    )
    return clustered.selectExpr(
        "row",
        "coalesce(leader.doc_id, doc_id) as class_id",
        "coalesce(class_size, 1) as class_size",
        "coalesce(leader.row_no = row_no, true) as is_first",
        *["coalesce(copies - 1, 0) + coalesce(links, 0) as n_links"] * count_links,
    )


def _verify_candidates(
    candidates: DataFrame, rules: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return ``(set_no, linked_to, links)`` rows.

    The rows are spanning edges of the verified links, with partial counts that sum to each set's link count.
    """
    load = F.greatest(
        F.lit(1 / rules.block_sets), F.octet_length("text") / rules.block_bytes
    )
    candidates = _prune_by_centroid(
        candidates.withColumn("load", load), rules, count_links
    )
    settled_sets = candidates.filter("settled").select("group", "set_no", "copies")
    representatives = settled_sets.groupBy("group").agg(
        F.min("set_no").alias("linked_to"), F.sum("copies").alias("total")
    )
    inferred_links = skew_join(settled_sets, representatives, ["group"]).selectExpr(
        "set_no", "linked_to", "total - copies as links"
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            set_nos, copies, sides = (
                table[name].to_numpy() for name in ("set_no", "copies", "side")
            )
            sets = (
                shingles
                for texts in table["text"].chunks
                for shingles in shingle_sets(texts, rules.shingle_words)
            )
            linked_to = set_nos.copy()
            link_counts = np.zeros_like(copies)
            for start, stop in pairwise(
                find_group_boundaries(table["tile"].to_numpy())
            ):
                tile = slice(start, stop)
                is_similar = (
                    pairwise_jaccard(list(islice(sets, stop - start)))
                    >= rules.threshold - _ROUNDING_TOLERANCE
                )
                link_counts[tile] = (
                    is_similar & (sides[tile, None] == -sides[tile])
                ) @ copies[tile]
                linked_to[tile] = set_nos[tile][
                    label_components(stop - start, *np.nonzero(is_similar))
                ]
            yield pa.record_batch(
                [set_nos, linked_to, link_counts], ["set_no", "linked_to", "links"]
            ).filter(link_counts > 0)

    tiles = in_tiles(candidates, "group").select(
        "tile", "side", "set_no", "copies", "text"
    )
    verified_links = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "set_no")
        .mapInArrow(verify_tiles, inferred_links.schema)
    )
    return materialize(verified_links.union(inferred_links))


def _prune_by_centroid(
    candidates: DataFrame, rules: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Flag candidates in large groups as ``settled`` when they need not be compared with each other.

    Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of
    a centroid are linked to each other. For clustering alone, it is enough that each is linked to the
    candidate nearest the centroid. The choice of centroid affects how much is pruned, not the result.
    """
    large_groups = materialize(
        candidates.groupBy("group")
        .agg(F.sum("load").alias("load"))
        .filter("load > 1")
        .drop("load")
    )
    if large_groups.isEmpty():
        return candidates.withColumn("settled", F.lit(False))

    @F.arrow_udf("double")
    def jaccard_distance(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        pairs = zip(
            shingle_sets(texts, rules.shingle_words),
            (np.frombuffer(c.as_py(), np.uint64) for c in centroids),
        )
        intersection_sizes, total_sizes = np.array(
            [
                (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in pairs
            ]
        ).T
        return pa.array(1 - intersection_sizes / (total_sizes - intersection_sizes))

    large_group_sets = skew_join(
        candidates,
        _compute_centroids(candidates, large_groups, rules.shingle_words),
        ["group"],
    )
    large_group_sets = materialize(
        large_group_sets.withColumn(
            "distance", jaccard_distance("text", "centre")
        ).drop("centre")
    )
    radius = F.lit((1 - rules.threshold) / 2)
    if not count_links:
        large_group_sets = skew_join(
            large_group_sets,
            large_group_sets.groupBy("group").agg(F.min("distance").alias("nearest")),
            ["group"],
        )
        radius = 1 - rules.threshold - F.col("nearest")
    small_group_sets = skew_join(
        candidates, large_groups, ["group"], "left_anti"
    ).withColumn("settled", F.lit(False))
    return small_group_sets.unionByName(
        large_group_sets.withColumn("settled", F.col("distance") <= radius).select(
            small_group_sets.columns
        )
    )


def _compute_centroids(
    candidates: DataFrame, groups: DataFrame, width: int
) -> DataFrame:
    """Compute each group's centroid (``centre``) as the shingles present in most of a small sample of its sets.

    The majority vote filters out edits specific to individual documents.
    """

    def compute_majority_shingles(sample: pa.Table) -> pa.Table:
        sets = list(shingle_sets(sample["text"].combine_chunks(), width))
        hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
        return pa.table(
            {
                "group": sample["group"][:1],
                "centre": [hashes[2 * counts > len(sets)].tobytes()],
            }
        )

    hash_buckets = candidates.groupBy(
        "group", F.pmod(F.xxhash64("set_no"), F.lit(_CENTROID_SAMPLE_SIZE))
    )
    sampled_ids = materialize(
        hash_buckets.agg(F.min("set_no").alias("set_no"))
        .join(groups, "group")
        .select("set_no")
    )
    samples = (
        candidates.join(sampled_ids, "set_no").select("group", "text").groupBy("group")
    )
    return materialize(
        samples.applyInArrow(compute_majority_shingles, "group long, centre binary")
    )
