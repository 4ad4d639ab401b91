"""Select the latest captures of detail pages and join them to listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.concurrency import run_concurrently
from hirelake.operators.bloom import prefilter_by_keys
from hirelake.operators.skew import skew_join, hot_keys


def filter_usable_captures(captures: DataFrame) -> DataFrame:
    """Return the captures whose ``html`` is neither null nor empty."""
    return captures.filter(F.col("html") != "")


def get_latest_per_url(captures: DataFrame) -> DataFrame:
    """Return the latest capture for each URL, breaking timestamp ties by the greatest ``html``."""
    other_cols = [
        name for name in captures.columns if name not in ("url", "captured_at", "html")
    ]
    latest = F.max(F.struct("captured_at", "html", *other_cols))
    return captures.groupBy("url").agg(latest.alias("latest")).select("url", "latest.*")


def get_latest_pages(listings: DataFrame, captures: DataFrame) -> DataFrame:
    """Return ``link``, ``captured_at`` and ``posting_html`` of the latest usable capture for each listing link.

    A Bloom filter drops other links before the shuffle, so the result may include a few false positives.
    """
    candidates = prefilter_by_keys(
        filter_usable_captures(captures),
        listings.select(F.col("link").alias("url")),
        ["url"],
    )
    return get_latest_per_url(candidates).withColumnsRenamed(
        {"url": "link", "html": "posting_html"}
    )


def attach_latest_page(listings: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``captured_at`` and ``posting_html`` from the latest usable capture of each listing's exact link.

    Unmatched listings are dropped. The join reuses the shuffle that selects the latest captures.
    """
    pages, hot_links = run_concurrently(
        listings.sparkSession,
        lambda: get_latest_pages(listings, captures),
        lambda: hot_keys(listings, ["link"]),
    )
    return skew_join(listings, pages, ["link"], hot=hot_links)
