"""Cardinality and similarity estimates for searches, using fixed-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake import settings
from hirelake.functions.dates import week_start
from hirelake.functions.text import fingerprint
from hirelake.operators.keyed import union_all
from hirelake.operators.listings import blanks_to_null
from hirelake.operators.skew import skew_join
from hirelake.schemas import LISTING_KEY
from hirelake.sources.scratch import materialize

# 2 ** 13 registers give a standard error of about 1.2%.
_HLL_BITS = 13
# Two searches with a Jaccard similarity of 0.3 collide in at least one band with a probability of 99.9%.
_BANDS, _HASHES_PER_BAND = 256, 3
# An LSH bucket with more searches than this is considered large.
_CROWD_SIZE = 16
# Popular listings put a search in more large buckets than this only if they make up about 40% of its listings.
_LARGE_BUCKET_COUNT_THRESHOLD = 16


def _hashed_sightings(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    hashed = blanks_to_null(sightings, LISTING_KEY).select(
        "run_id", fingerprint(*LISTING_KEY).alias("key")
    )
    return skew_join(hashed, runs, ["run_id"])


def distinct_listing_estimates(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate distinct listing counts at the ``search``, ``week`` and ``all`` levels with HyperLogLog.

    The history is scanned once to build a sketch per search and week. These are then merged for each level.
    """
    sketches = (
        _hashed_sightings(sightings, runs)
        .groupBy("search_name", week_start("started_at").alias("week_start"))
        .agg(
            F.count("*").alias("sightings"),
            F.hll_sketch_agg("key", _HLL_BITS).alias("sketch"),
        )
    )
    sketches = materialize(sketches)
    rollups = [
        sketches.groupBy(*group_cols).agg(
            F.lit(level).alias("level"),
            F.coalesce(F.sum("sightings"), F.lit(0)).alias("sighting_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listing_estimate"),
        )
        for level, group_cols in {
            "search": ["search_name"],
            "week": ["week_start"],
            "all": [],
        }.items()
    ]
    return union_all(*rollups).select(
        "level", "search_name", "week_start", "sighting_count", "listing_estimate"
    )


def overlapping_searches(
    sightings: DataFrame,
    runs: DataFrame,
    *,
    min_overlap: float = 0.25,
    sketch_size: int = 1000,
) -> DataFrame:
    """Find pairs of searches whose listing sets have an estimated Jaccard similarity of at least ``min_overlap``.

    MinHash LSH generates candidate pairs. Similarity is then estimated from bottom-k sketches (each search's
    ``sketch_size`` smallest key hashes), which is exact for small searches and has a standard error of at most
    0.016 otherwise. The default threshold therefore retains almost every pair with a similarity of 0.3.
    """
    search_keys = materialize(
        _hashed_sightings(sightings, runs).select("search_name", "key").distinct()
    )
    # Spark applies the rank limit in each task before the shuffle, so no task has to hold a whole search.
    rank = F.row_number().over(Window.partitionBy("search_name").orderBy("key"))
    bottom_k = search_keys.withColumn("rank", rank).filter(F.col("rank") <= sketch_size)
    sketches = materialize(
        bottom_k.groupBy("search_name").agg(F.collect_list("key").alias("keys"))
    )

    pairs = candidate_pairs(
        search_keys,
        sketches.select("search_name", F.explode("keys").alias("key")),
        min_overlap,
    )
    for side in ("a", "b"):
        side_sketches = sketches.toDF(f"search_{side}", f"keys_{side}")
        pairs = skew_join(materialize(pairs), side_sketches, [f"search_{side}"])
    sample = F.slice(F.sort_array(F.array_union("keys_a", "keys_b")), 1, sketch_size)
    jaccard = F.size(
        F.array_intersect(sample, F.array_intersect("keys_a", "keys_b"))
    ) / F.size(sample)
    estimates = pairs.select("search_a", "search_b", jaccard.alias("overlap_estimate"))
    return estimates.filter(F.col("overlap_estimate") >= min_overlap)


def candidate_pairs(
    search_keys: DataFrame,
    sketch_keys: DataFrame | None = None,
    min_overlap: float = 0.0,
) -> DataFrame:
    """Generate ``(search_a, search_b)`` candidate pairs from ``(search_name, key)`` rows using MinHash LSH.

    The collision probability per band is the cube of the Jaccard similarity, but a listing common to all searches
    still puts a fixed fraction of them in large buckets. Searches that collide there by chance are paired only
    if they share one of their rarer keys. This prefix filter retains every pair that shares ``min_overlap`` of
    each search's ``sketch_keys`` (default: all ``search_keys``). Buckets that remain large are split across tasks.
    """
    buckets = materialize(_shared_buckets(materialize(_band_buckets(search_keys))))
    chance_collisions = buckets.filter("by_chance")
    sketch_keys = search_keys if sketch_keys is None else sketch_keys
    keys_to_filter = materialize(
        sketch_keys.join(chance_collisions, "search_name", "left_semi")
    )
    sub_buckets = chance_collisions.join(
        _prefix_filter_keys(keys_to_filter, min_overlap), "search_name"
    )
    sub_buckets = materialize(
        sub_buckets.select("search_name", F.xxhash64("bucket", "key").alias("bucket"))
    )

    left = (
        buckets.filter("not by_chance")
        .drop("by_chance")
        .union(sub_buckets)
        .toDF("one", "bucket")
    )
    right = buckets.drop("by_chance").union(sub_buckets).toDF("other", "bucket")
    pair_cols = F.least("one", "other").alias("search_a"), F.greatest(
        "one", "other"
    ).alias("search_b")
    return (
        skew_join(left, right, ["bucket"])
        .filter("one != other")
        .select(*pair_cols)
        .distinct()
    )


def _band_buckets(search_keys: DataFrame) -> DataFrame:
    """Return one ``(search_name, bucket)`` row per search and LSH band.

    Each task shuffles all bands of every search it processes. Range partitioning colocates a search's keys,
    so this happens about once per search, while still splitting a very large search across tasks.
    """
    num_partitions = settings.shuffle_partitions(search_keys.sparkSession)
    partitioned = search_keys.repartitionByRange(
        num_partitions, "search_name", "key"
    ).sortWithinPartitions("search_name")
    banded = partitioned.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(_BANDS)))
    )
    min_hashes = [
        F.min(F.xxhash64("band", F.lit(index), "key"))
        for index in range(_HASHES_PER_BAND)
    ]
    return (
        banded.groupBy("search_name", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _shared_buckets(buckets: DataFrame) -> DataFrame:
    """Keep buckets with multiple searches. ``by_chance`` flags large-bucket rows whose search is in few large buckets."""
    shared = skew_join(
        buckets, buckets.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    is_large = F.col("count") > _CROWD_SIZE
    large_bucket_count = F.count_if(is_large).over(Window.partitionBy("search_name"))
    return shared.select(
        "search_name",
        "bucket",
        (is_large & (large_bucket_count <= _LARGE_BUCKET_COUNT_THRESHOLD)).alias(
            "by_chance"
        ),
    )


def _prefix_filter_keys(search_keys: DataFrame, min_overlap: float) -> DataFrame:
    """Drop each search's most frequent keys, keeping the dropped fraction below ``min_overlap``.

    All searches use the same key order, so two that share ``min_overlap`` of their keys both retain the rarest shared key.
    """
    with_counts = skew_join(search_keys, search_keys.groupBy("key").count(), ["key"])
    share = F.cume_dist().over(
        Window.partitionBy("search_name").orderBy(F.desc("count"), "key")
    )
    return (
        with_counts.withColumn("share", share)
        .filter(F.col("share") >= min_overlap)
        .select("search_name", "key")
    )
