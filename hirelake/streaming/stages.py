"""Streaming versions of the three pipeline stages, sharing workspace tables with the batch jobs.

State lives in the tables, so losing a checkpoint causes no duplicates or data loss, and batch jobs
can run between streaming runs. To avoid full table scans, each micro-batch reads only the ranges of
narrow, sorted projections that cover its dates, links and IDs. There is no watermark because listing
keys must never expire and ``listing_date`` is not an arrival time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.concurrency import run_concurrently
from hirelake.operators.captures import filter_usable_captures
from hirelake.operators.cards import listing_cards
from hirelake.operators.keyed import first_per_key, first_per_new_key, union_all
from hirelake.operators.listings import next_posting_id, get_pending_listings
from hirelake.operators.ranges import prefilter_by_ranges
from hirelake.plans.collect import store_pending_listings
from hirelake.plans.parse import parse_new
from hirelake.plans.quarantine import quarantine_rejected
from hirelake.plans.workspace import MERGED_ORDER, Workspace, to_merged_schema
from hirelake.schemas import LISTING_KEY, LONG, schema
from hirelake.sources.files import join_uri
from hirelake.sources.scratch import materialize
from hirelake.streaming import monitors
from hirelake.streaming.runtime import start


def merge_arriving_sightings(
    workspace: Workspace, sightings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each listing to the merged listings table once, in the first micro-batch that contains it."""
    _materialize_history(workspace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _append_new_listings(workspace, batch, "table")

    return start(sightings, workspace, "sightings", write_batch, interval)


def ingest_arriving_pages(
    workspace: Workspace, result_pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Extract cards from incoming result pages and append new listings to the merged listings table."""
    _materialize_history(workspace)
    return start(
        result_pages,
        workspace,
        "ingest",
        lambda batch, _: _ingest(workspace, batch),
        interval,
    )


def collect_arriving_captures(
    workspace: Workspace, captures: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Store each pending listing in the first micro-batch that has a usable capture of its link."""
    _materialize_history(workspace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pending = _pending_for_links(
            workspace, filter_usable_captures(batch).select("url")
        )
        store_pending_listings(workspace.store, pending, batch, _next_id(workspace))

    return start(captures, workspace, "collect", write_batch, interval)


def parse_arriving_postings(
    workspace: Workspace, postings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Parse each incoming posting once, appending to the parent, child and quarantine tables."""
    return start(
        postings,
        workspace,
        "parse",
        lambda batch, _: parse_new(workspace, batch),
        interval,
    )


def run_arriving_pages(
    workspace: Workspace,
    result_pages: DataFrame,
    captures: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the list, collect and parse stages as result pages and detail pages arrive, in either order.

    Both inputs feed one query, which is the only writer of the tables. The latest capture of each URL
    is retained so that a card arriving after its detail page can still be joined to it.
    """
    _materialize_history(workspace)
    capture_table = monitors.latest_captures(workspace)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cards = _validate_cards(
            workspace, batch.filter("is_list").select(result_pages.columns)
        )
        new_captures = filter_usable_captures(
            batch.filter("not is_list").select(captures.columns)
        )
        run_concurrently(
            workspace.spark,
            lambda: _append_new_listings(workspace, cards, "page"),
            lambda: monitors.upsert_captures(capture_table, new_captures),
        )
        pending = _pending_for_links(
            workspace, cards.select("link").union(new_captures.select("url"))
        )
        pages = prefilter_by_ranges(
            capture_table.changes.read(),
            pending.select(F.col("link").alias("url")),
            "url",
        )
        store_pending_listings(
            workspace.store,
            pending,
            pages.select(captures.columns),
            _next_id(workspace),
        )
        workspace.store.follow(
            join_uri(workspace.parsed.path, "bookmark"),
            lambda rows, _: parse_new(workspace, rows),
        )

    combined = union_all(
        result_pages.withColumn("is_list", F.lit(True)),
        captures.withColumn("is_list", F.lit(False)),
    )
    return start(combined, workspace, "all", write_batch, interval)


def _materialize_history(workspace: Workspace) -> None:
    """Deduplicate and write the seed listings once, so that micro-batches only need to append."""
    listings = workspace.listings
    if listings.seed is not None and not listings.live_commits():
        listings.replace(first_per_key(listings.read(), LISTING_KEY, MERGED_ORDER))


def _validate_cards(workspace: Workspace, result_pages: DataFrame) -> DataFrame:
    return quarantine_rejected(
        listing_cards(result_pages), workspace.rejected_cards, strict=False
    )


def _ingest(workspace: Workspace, result_pages: DataFrame) -> None:
    _append_new_listings(workspace, _validate_cards(workspace, result_pages), "page")


def _append_new_listings(
    workspace: Workspace, sightings: DataFrame, source: str
) -> None:
    batch = to_merged_schema(
        sightings, source, merge_no=workspace.listings.next_commit_no()
    )
    workspace.listings.append(
        first_per_new_key(
            batch, workspace.listed_keys.near(batch), LISTING_KEY, MERGED_ORDER
        )
    )


def _pending_for_links(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Return the listings that match ``links`` and have not been stored yet."""
    links = links.toDF("link")
    listings = materialize(
        workspace.listings_by_link.near(links).join(
            links.distinct(), "link", "left_semi"
        )
    )
    # A null listing date may have been stored as an empty string, so look up both.
    dates = listings.select("listing_date").union(
        listings.select("listing_date").fillna("")
    )
    return materialize(
        get_pending_listings(listings, workspace.stored_keys.near(dates), MERGED_ORDER)
    )


def _next_id(workspace: Workspace) -> int:
    """Return the next posting ID, using a high-water mark updated incrementally from the store's new rows."""
    max_id_table = workspace.table(
        "lookup/highest_id", schema(posting_id=LONG), merge=_max_posting_id
    )

    def update_max_id(rows: DataFrame, is_snapshot: bool) -> None:
        (max_id_table.replace if is_snapshot else max_id_table.append)(
            _max_posting_id(rows)
        )

    workspace.store.follow(join_uri(max_id_table.path, "bookmark"), update_max_id)
    return next_posting_id(max_id_table.read())


def _max_posting_id(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("posting_id").alias("posting_id"))
