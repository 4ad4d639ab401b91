"""Stage two: load pending listings and their captured pages into the posting store, and maintain the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.concurrency import run_concurrently
from hirelake.operators.bloom import build_bloom_filter
from hirelake.operators.captures import (
    get_latest_pages,
    get_latest_per_url,
    filter_usable_captures,
)
from hirelake.operators.extraction import extract
from hirelake.operators.keyed import union_all
from hirelake.operators.listings import (
    select_listing_keys,
    next_posting_id,
    assign_posting_ids_from,
    get_pending_listings,
)
from hirelake.operators.postings import content_tag, content_text
from hirelake.operators.skew import skew_join, hot_keys
from hirelake.plans.publish import publish_workspace
from hirelake.plans.workspace import MERGED_ORDER, Workspace
from hirelake.schemas import LISTING_KEY, RAW_POSTINGS
from hirelake.sources import publishing
from hirelake.sources.folders import small_files_conf, read_detail_captures
from hirelake.sources.scratch import intermediate_tables, materialize
from hirelake.sources.state import StateTable


def collect_pages(workspace: Workspace, captures: DataFrame, destination: str) -> None:
    """Store every pending listing that has a capture, then publish the full store in one compacted write."""
    store_pending(workspace.store, workspace.listings.read(), captures)
    publish_workspace(workspace, destination, publishing.POSTINGS)


def load_detail_captures(workspace: Workspace, folder: str) -> None:
    """Load a folder of saved detail pages and its index into the page table, which is much cheaper to scan."""
    with small_files_conf(workspace.spark):
        workspace.detail_pages.replace(read_detail_captures(workspace.spark, folder))


@intermediate_tables()
def store_pending(
    store: StateTable, listings: DataFrame, captures: DataFrame, *, share: float = 1.0
) -> None:
    """Append new ``listings`` to the store with their latest pages, assigning IDs in listing order.

    Listings without a usable capture stay pending. A ``share`` below 1 processes only that fraction of
    the work, to split a large backlog into separate commits. Pending listings and the next ID are
    derived from the store, so later runs resume without duplicates or gaps.
    """
    stored = store.read()
    pending, first_id = run_concurrently(
        store.spark,
        lambda: materialize(get_pending_listings(listings, stored, MERGED_ORDER)),
        lambda: next_posting_id(stored),
    )
    store_pending_listings(store, pending, captures, first_id, share)


def store_pending_listings(
    store: StateTable,
    pending: DataFrame,
    captures: DataFrame,
    first_id: int,
    share: float = 1.0,
) -> None:
    """Append listings already known to be pending. Captures are scanned once and filtered to the pending links."""
    pages, hot_links = run_concurrently(
        store.spark,
        lambda: materialize(get_latest_pages(pending, captures)),
        lambda: hot_keys(pending, ["link"]),
    )
    # Assign IDs before joining the pages to keep the HTML out of the sort.
    captured = skew_join(
        pending, pages.select("link"), ["link"], "left_semi", hot=hot_links
    )
    numbered = assign_posting_ids_from(captured, first_id, MERGED_ORDER)
    if share < 1:
        numbered = numbered.filter(
            F.col("posting_id") < first_id + int(share * numbered.count())
        )
    store.append(skew_join(numbered, pages, ["link"]))


def compact_store(workspace: Workspace) -> None:
    """Rewrite all postings, including duplicates, into evenly sized files. The raw store is unchanged.

    The target file size is set by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    workspace.compacted.replace(workspace.store.read().hint("rebalance", "posting_id"))


def summarize_store(workspace: Workspace) -> None:
    """Write a Bloom filter of stored keys (two bytes per posting) that crawlers can query without the store."""
    workspace.key_filter.replace(
        build_bloom_filter(select_listing_keys(workspace.store.read()), LISTING_KEY)
    )


def repair_store(workspace: Workspace, captures: DataFrame) -> DataFrame:
    """Replace stored pages that lack a description with the latest capture of their link that has one.

    Returns one row per affected posting, with a ``repaired`` flag and the new page's capture time and
    text. Only captures of the failed links are parsed.
    """
    stored = workspace.store.read()
    paths = workspace.description_paths
    checked = extract(
        stored.select(RAW_POSTINGS.names),
        "posting_html",
        description=content_tag(paths),
    )
    failed = materialize(checked.filter(F.isnull("description")).drop("description"))

    failed_urls = failed.select(F.col("link").alias("url")).distinct()
    candidates = skew_join(
        filter_usable_captures(captures), failed_urls, ["url"], "left_semi"
    )
    valid_captures = extract(
        candidates, "html", keep_html=True, raw_text=content_text(paths)
    ).dropna(subset="raw_text")
    pages = get_latest_per_url(valid_captures).withColumnsRenamed(
        {"url": "link", "html": "posting_html"}
    )
    results = materialize(skew_join(failed, pages, ["link"], "left"))

    repaired = results.dropna(subset="posting_html")
    workspace.store.replace(
        union_all(stored.join(repaired, "posting_id", "left_anti"), repaired)
    )
    return results.select(
        "posting_id",
        "link",
        F.isnotnull("raw_text").alias("repaired"),
        "captured_at",
        "raw_text",
    )
