"""Reconciliation and integrity reports for the listings, the posting store and the parsed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import sha256
from hirelake.operators.captures import filter_usable_captures
from hirelake.operators.extraction import extract
from hirelake.operators.keyed import join_on, aggregate_by_key, union_all
from hirelake.operators.listings import (
    blanks_to_null,
    get_first_sightings,
    select_listing_keys,
)
from hirelake.operators.postings import content_tag, has_bad_date
from hirelake.operators.skew import skew_join, hot_keys
from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS, SIGHTING_ORDER
from hirelake.sources.scratch import materialize


def match_stored(sightings: DataFrame, store: DataFrame) -> DataFrame:
    """Left join listings to stored postings on the listing key, labeling each row ``both`` or ``left_only``."""
    listings = get_first_sightings(sightings).select(*LISTING_COLUMNS)
    postings = blanks_to_null(store).select(
        *LISTING_KEY, "posting_id", F.col("link").alias("stored_link")
    )
    if skewed_keys := hot_keys(postings, LISTING_KEY):
        # A salted join cannot identify unmatched listings, so find them with a separate anti join.
        listings = materialize(listings)
        unmatched = join_on(
            listings, select_listing_keys(store).distinct(), LISTING_KEY, "left_anti"
        )
        joined = union_all(
            skew_join(
                postings, listings, LISTING_KEY, nulls_match=True, hot=skewed_keys
            ),
            unmatched,
        )
    else:
        joined = join_on(listings, postings, LISTING_KEY, "left")
    state = F.when(F.isnull("posting_id"), "left_only").otherwise("both")
    return joined.select(
        *LISTING_COLUMNS, state.alias("match_state"), "posting_id", "stored_link"
    )


def stored_per_listing(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Return each listing with its stored posting count and the ID and HTML hash of its first posting."""
    first_posting = F.min(
        F.struct("posting_id", sha256("posting_html").alias("html_sha256"))
    )
    stored = aggregate_by_key(
        blanks_to_null(store),
        LISTING_KEY,
        stored_count=F.count("*"),
        first=first_posting,
    )
    return (
        join_on(listings, stored, LISTING_KEY, "left")
        .select(*LISTING_COLUMNS, "stored_count", "first.*")
        .fillna(0, "stored_count")
    )


def listing_progress(
    listings: DataFrame, store: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Label each listing as ``pending``, ``rejected`` or ``parsed``, and add its first posting's parsed columns."""
    stored = (
        blanks_to_null(store)
        .groupBy(*LISTING_KEY)
        .agg(F.min("posting_id").alias("posting_id"))
    )
    details = parsed.drop(*LISTING_COLUMNS)
    joined = join_on(
        listings.select(*LISTING_COLUMNS),
        stored.join(details, "posting_id", "left"),
        LISTING_KEY,
        "left",
    )
    state = (
        F.when(F.isnull("posting_id"), "pending")
        .when(F.isnull("raw_text"), "rejected")
        .otherwise("parsed")
    )
    return joined.select(*LISTING_COLUMNS, state.alias("state"), *details.columns)


def reconcile(store: DataFrame, sightings: DataFrame) -> DataFrame:
    """Reconcile stored postings with sightings, labeling each ``repeat``, ``orphan``, ``other_link`` or ``ok``."""
    postings = blanks_to_null(store).select("posting_id", *LISTING_COLUMNS)
    keyed_sightings = blanks_to_null(sightings).select(
        *LISTING_KEY, F.struct(*SIGHTING_ORDER, "link").alias("sighting")
    )
    first_by_key = aggregate_by_key(
        union_all(postings.drop("link"), keyed_sightings),
        LISTING_KEY,
        first_posting_id=F.min("posting_id"),
        listing=F.min("sighting"),
    )
    status = (
        F.when(F.col("posting_id") != F.col("first_posting_id"), "repeat")
        .when(F.isnull("listing"), "orphan")
        .when(~F.col("link").eqNullSafe(F.col("listing.link")), "other_link")
        .otherwise("ok")
    )
    return skew_join(
        postings,
        first_by_key.dropna(subset="first_posting_id"),
        LISTING_KEY,
        nulls_match=True,
    ).select(
        "posting_id",
        "link",
        "first_posting_id",
        F.col("listing.link").alias("listing_link"),
        status.alias("status"),
    )


def funnel_by_company(
    sightings: DataFrame, attempts: DataFrame, captures: DataFrame, store: DataFrame
) -> DataFrame:
    """Count attempted, captured, stored and parsed listings per company, evaluating each stage independently."""
    link_status = union_all(
        attempts.select("link", F.lit(True).alias("tried")),
        filter_usable_captures(captures).select(
            F.col("url").alias("link"), F.lit(True).alias("captured")
        ),
    )
    link_status = link_status.groupBy("link").agg(
        F.bool_or("tried").alias("tried"), F.bool_or("captured").alias("captured")
    )
    pages = blanks_to_null(
        extract(
            store.select(*LISTING_KEY, "posting_html"),
            "posting_html",
            found=content_tag(),
        ),
        LISTING_KEY,
    )
    parse_status = pages.groupBy(*LISTING_KEY).agg(
        F.bool_or(F.isnotnull("found") & ~has_bad_date()).alias("parsed")
    )

    listings = join_on(
        get_first_sightings(sightings), parse_status, LISTING_KEY, "left"
    ).select("company_name", "link", "parsed")
    return (
        skew_join(materialize(listings), link_status, ["link"], "left")
        .groupBy("company_name")
        .agg(
            F.count("*").alias("listed"),
            F.count_if("tried").alias("tried"),
            F.count_if("captured").alias("captured"),
            F.count("parsed").alias("stored"),
            F.count_if("parsed").alias("parsed"),
        )
        .withColumn("parsed_share", F.col("parsed") / F.col("listed"))
    )


def parent_child_problems(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Check parsed postings against their bullet lists, returning one row per posting ID and failed integrity check."""
    parent_details = parents.select(
        "posting_id", F.col("link").alias("parent_link"), "raw_text"
    )
    child_summary = (
        skew_join(
            children.select("posting_id", "link", "parsed_lists"),
            parent_details,
            ["posting_id"],
            "left",
        )
        .groupBy("posting_id")
        .agg(
            F.count("*").alias("child_rows"),
            F.bool_or(F.col("link") != F.col("parent_link")).alias("link_differs"),
            F.bool_or(~F.col("raw_text").contains(F.col("parsed_lists"))).alias(
                "text_differs"
            ),
        )
    )
    duplicate_links = (
        parents.groupBy("link")
        .agg((F.count("*") > 1).alias("link_shared"))
        .filter("link_shared")
    )
    parent_links = skew_join(
        parents.select("posting_id", "link"), duplicate_links, ["link"], "left"
    )
    checks = {
        "no_parent": F.isnull("link"),
        "no_child": F.isnull("child_rows"),
        "link_differs": F.col("link_differs"),
        "text_differs": F.col("text_differs"),
        "link_shared": F.col("link_shared"),
    }
    violations = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return parent_links.join(child_summary, "posting_id", "full").select(
        "posting_id",
        F.explode(violations).alias("problem"),
        F.coalesce("child_rows", F.lit(0)).alias("child_rows"),
    )
