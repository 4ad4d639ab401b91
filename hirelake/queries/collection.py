"""Queries on the crawl backlog, the posting store and the fetch log."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.names import POSTING_FILE_NAME, format_file_name
from hirelake.operators.bloom import probe_bloom_filter
from hirelake.operators.captures import attach_latest_page
from hirelake.operators.cards import extract_cards
from hirelake.operators.listings import (
    get_first_sightings,
    select_listing_keys,
    get_pending_listings,
    with_posting_ids,
    without_errors,
)
from hirelake.plans.collect import summarize_store
from hirelake.plans.workspace import Workspace
from hirelake.reports import attempts, store
from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS, SIGHTING_ORDER
from hirelake.sources.inputs import read_input, read_inputs
from hirelake.sources.scratch import materialize


def pending_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl backlog: listings whose detail page is not stored yet."""
    return get_pending_listings(
        *read_inputs(spark, data_dir, "listing_runs", "raw_postings")
    )


def pending_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listings on the captured results pages that have not been collected yet."""
    pages, postings = read_inputs(spark, data_dir, "result_pages", "raw_postings")
    return get_pending_listings(
        without_errors(extract_cards(pages)).select(*LISTING_COLUMNS, *SIGHTING_ORDER),
        postings,
    )


def mark_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to all matching stored postings and flag whether it has been collected."""
    return store.match_stored(
        *read_inputs(spark, data_dir, "listing_runs", "raw_postings")
    )


def attach_page_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose link was captured, each with its latest usable page."""
    sightings, captures = read_inputs(spark, data_dir, "listing_runs", "detail_pages")
    return attach_latest_page(
        materialize(get_first_sightings(sightings).select(*LISTING_COLUMNS)), captures
    )


def assign_posting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending listings with the consecutive ids and file names they would be stored under."""
    sightings, postings = read_inputs(spark, data_dir, "listing_runs", "raw_postings")
    file_name = format_file_name(POSTING_FILE_NAME, "posting_id").alias("file_name")
    return with_posting_ids(get_pending_listings(sightings, postings), postings).select(
        "posting_id", file_name, *sightings.columns
    )


def approx_stored_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each listing against a persisted Bloom filter of stored keys; false means definitely new."""
    sightings, postings = read_inputs(spark, data_dir, "listing_runs", "raw_postings")
    workspace = Workspace.temporary(spark, store=postings)
    summarize_store(workspace)
    return probe_bloom_filter(
        select_listing_keys(sightings),
        LISTING_KEY,
        workspace.key_filter.read(),
        "maybe_stored",
    )


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings attempted, captured, stored and parsed per company."""
    tables = read_inputs(
        spark,
        data_dir,
        "listing_runs",
        "fetch_attempts",
        "detail_pages",
        "raw_postings",
    )
    return store.funnel_by_company(*tables)


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored posting against the history: duplicate, orphan, link mismatch or valid."""
    return store.reconcile(
        *read_inputs(spark, data_dir, "raw_postings", "listing_runs")
    )


def audit_parent_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find integrity violations between archived postings and their bullet lists."""
    return store.parent_child_problems(
        *read_inputs(spark, data_dir, "archived_postings", "archived_lists")
    )


def retry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each link as done, abandoned, due or waiting as of the latest attempt in the log."""
    fetch_log = read_input(spark, data_dir, "fetch_attempts")
    return attempts.with_retry_status(
        attempts.attempt_stats_per_link(fetch_log),
        attempts.global_max(fetch_log, "started_at"),
    )


def fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending links currently eligible under the retry policy, in fetch order."""
    fetch_log, captures = read_inputs(spark, data_dir, "fetch_attempts", "detail_pages")
    return attempts.links_to_fetch(
        pending_listings(spark, data_dir), fetch_log, captures
    )


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run progress, fetch rate and estimated time remaining at each fetch attempt."""
    return attempts.run_progress(read_input(spark, data_dir, "fetch_attempts"))


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate and duration of first, second and later attempts."""
    return attempts.success_by_try(read_input(spark, data_dir, "fetch_attempts"))


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failures, which suggest dead links or blocking."""
    return attempts.failure_streaks(read_input(spark, data_dir, "fetch_attempts"))


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each listing's first sighting and the successful fetch of its page."""
    return attempts.fetch_lag(
        *read_inputs(spark, data_dir, "listing_runs", "crawl_runs", "fetch_attempts")
    )


def approx_fetch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail fetch latency per day and outcome, for tuning delays and timeouts."""
    return attempts.fetch_time_quantiles(read_input(spark, data_dir, "fetch_attempts"))
