"""Entity resolution reports for duplicate jobs and companies that exact deduplication misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import listing_day
from hirelake.functions.names import job_address
from hirelake.functions.text import fold_text, sha256
from hirelake.operators.components import find_linked_components
from hirelake.operators.edit_join import edit_distance_join
from hirelake.operators.keyed import aggregate_by_key, union_all
from hirelake.operators.listings import blanks_to_null, select_listing_keys
from hirelake.operators.skew import skew_join
from hirelake.schemas import LISTING_KEY, SIGHTING_ORDER
from hirelake.sources.scratch import materialize

_NORMALIZED_COLUMNS = {
    "folded_title": "job_title",
    "folded_company": "company_name",
    "folded_location": "location",
}


def with_address(sightings: DataFrame) -> DataFrame:
    """Convert blanks to null and add ``address``, the link without tracking parameters."""
    return blanks_to_null(sightings).withColumn("address", job_address("link"))


def first_per_address(sightings: DataFrame) -> DataFrame:
    """Return the first sighting of each job address, with its counts of distinct full links and listing keys."""
    sightings = with_address(sightings).dropna(subset="address")
    keys = aggregate_by_key(
        sightings,
        ["address", *LISTING_KEY],
        first=F.min(F.struct(*SIGHTING_ORDER, "link")),
    )
    links = (
        sightings.select("link").distinct().select(job_address("link").alias("address"))
    )
    combined = union_all(
        keys.select("address", F.struct("first", *LISTING_KEY).alias("row")), links
    )
    count_exprs = {
        "link_count": F.count_if(F.isnull("row")),
        "key_count": F.count("row"),
    }
    return aggregate_by_key(
        combined, ["address"], row=F.min("row"), **count_exprs
    ).select(
        "address",
        "row.first.link",
        *[f"row.{name}" for name in LISTING_KEY],
        *[f"row.first.{name}" for name in SIGHTING_ORDER],
        *count_exprs,
    )


def spelling_variants(sightings: DataFrame) -> DataFrame:
    """Find listings that differ from another listing only in case, whitespace or Unicode form."""
    listings = aggregate_by_key(
        blanks_to_null(sightings), LISTING_KEY, seen=F.min(F.struct(*SIGHTING_ORDER))
    )
    normalized = materialize(
        listings.withColumns(
            {name: fold_text(source) for name, source in _NORMALIZED_COLUMNS.items()}
        )
    )
    group_cols = [*_NORMALIZED_COLUMNS, "listing_date"]
    groups = aggregate_by_key(
        normalized, group_cols, variant_count=F.count("*"), first_seen=F.min("seen")
    ).filter("variant_count > 1")
    return skew_join(normalized, groups, group_cols, nulls_match=True).select(
        *LISTING_KEY,
        *_NORMALIZED_COLUMNS,
        "variant_count",
        (F.col("seen") == F.col("first_seen")).alias("is_first"),
    )


def near_duplicate_titles(sightings: DataFrame) -> DataFrame:
    """Find listing pairs with the same company, location and date whose titles have an edit distance of 1 or 2."""
    keys = select_listing_keys(sightings).dropna(subset="company_name")
    pairs = edit_distance_join(
        keys, ["company_name", "location", "listing_date"], "job_title"
    )
    return pairs.withColumnsRenamed({"text_a": "title_a", "text_b": "title_b"})


def find_reposts(sightings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find series of two or more listing dates for the same job, with gaps of at most ``max_gap_days``."""
    job_cols = ["job_title", "company_name", "location"]
    job_dates = select_listing_keys(sightings).select(
        *job_cols, listing_day("listing_date").alias("day")
    )
    job_dates = job_dates.dropna(subset=["job_title", "company_name", "day"]).distinct()
    # Each window partition has at most one row per calendar day, regardless of the number of sightings.
    window = Window.partitionBy(*job_cols).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(window))
    sessionized = job_dates.withColumn("gap", F.when(gap <= max_gap_days, gap))
    sessionized = sessionized.withColumn(
        "first_day", F.max(F.when(F.isnull("gap"), F.col("day"))).over(window)
    )
    return (
        sessionized.groupBy(*job_cols, "first_day")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("day_count"),
            F.max("gap").alias("longest_gap"),
        )
        .filter("day_count > 1")
    )


def identity_clusters(sightings: DataFrame) -> DataFrame:
    """Cluster listing keys into connected components linked by shared job addresses.

    Each cluster is identified by its first sighting.
    """
    edges = aggregate_by_key(
        with_address(sightings),
        [*LISTING_KEY, "address"],
        seen=F.min(F.struct(*SIGHTING_ORDER)),
    )
    edges = materialize(
        edges.withColumn("node", F.unhex(sha256(F.to_json(F.array(*LISTING_KEY)))))
    )
    clustered = materialize(
        _with_group(edges, find_linked_components(edges, "node", "address"), "node")
    )
    address_counts = clustered.groupBy("group").agg(
        F.count_distinct("address").alias("address_count")
    )
    keys = materialize(
        aggregate_by_key(clustered, [*LISTING_KEY, "group"], seen=F.min("seen"))
    )
    roots = keys.groupBy("group").agg(
        F.min("seen").alias("root"), F.count("*").alias("key_count")
    )
    return skew_join(keys, roots.join(address_counts, "group"), ["group"]).select(
        *LISTING_KEY,
        *[F.col("root")[name].alias(f"root_{name}") for name in SIGHTING_ORDER],
        "key_count",
        "address_count",
    )


def company_aliases(sightings: DataFrame) -> DataFrame:
    """Map company names linked by shared job addresses to a canonical name, the one with the most addresses."""
    edges = (
        with_address(sightings)
        .select("company_name", "address")
        .dropna(subset="company_name")
    )
    edges = materialize(edges.distinct())
    names = edges.groupBy("company_name").agg(F.count("address").alias("address_count"))
    names = materialize(
        _with_group(
            names,
            find_linked_components(edges, "company_name", "address"),
            "company_name",
        )
    )
    canonical_name = F.min(F.struct(-F.col("address_count"), "company_name"))[
        "company_name"
    ]
    groups = names.groupBy("group").agg(
        canonical_name.alias("canonical_name"), F.count("*").alias("group_size")
    )
    return skew_join(names, groups, ["group"]).drop("group")


def _with_group(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    return skew_join(df, components, [node_col], "left").withColumn(
        "group", F.coalesce("group", node_col)
    )
