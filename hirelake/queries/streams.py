"""Queries that backfill each stream from its input table and return the final output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.text import sha256
from hirelake.operators.listings import next_posting_id
from hirelake.operators.postings import with_list_count
from hirelake.plans.publish import publish_workspace
from hirelake.plans.workspace import Workspace
from hirelake.queries.stages import (
    read_merged_listings,
    page_hash,
    create_seeded_workspace,
)
from hirelake.reports.published import listing_states
from hirelake.schemas import LISTING_COLUMNS, SIGHTING_ORDER
from hirelake.sources.inputs import read_input, read_inputs
from hirelake.sources.publishing import load_published
from hirelake.sources.scratch import scratch_folder
from hirelake.streaming import monitors, stages
from hirelake.streaming.backfill import backfill


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream runs in order and emit each listing once, on its first sighting."""
    workspace = Workspace.temporary(spark)
    sightings = read_input(spark, data_dir, "listing_runs")
    backfill(
        workspace, sightings, stages.merge_arriving_sightings, ascending_by="run_id"
    )
    return workspace.listings.read().select(*LISTING_COLUMNS, *SIGHTING_ORDER)


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream results pages in arbitrary order and return the merged listings."""
    workspace = Workspace.temporary(
        spark, history=read_input(spark, data_dir, "listing_runs")
    )
    backfill(
        workspace,
        read_input(spark, data_dir, "result_pages"),
        stages.ingest_arriving_pages,
    )
    return read_merged_listings(workspace)


def stream_collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captures and return the new postings stored for pending listings."""
    workspace = create_seeded_workspace(spark, data_dir)
    backfill(
        workspace,
        read_input(spark, data_dir, "detail_pages"),
        stages.collect_arriving_captures,
    )
    new_postings = workspace.store.read_with_commit_no().filter("commit_no > 0")
    return new_postings.select(
        "posting_id", *LISTING_COLUMNS, "captured_at", page_hash()
    )


def stream_parse_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each streamed posting once and return the parsed postings with their bullet list counts."""
    workspace = Workspace.temporary(spark)
    backfill(
        workspace,
        read_input(spark, data_dir, "raw_postings"),
        stages.parse_arriving_postings,
    )
    return with_list_count(workspace.parsed.read(), workspace.bullet_lists.read())


def stream_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream results pages and detail pages together and return each published listing's state."""
    workspace = create_seeded_workspace(spark, data_dir)
    destination = scratch_folder(spark, "published")
    first_new_id = next_posting_id(workspace.store.read())
    pages = read_inputs(spark, data_dir, "result_pages", "detail_pages")
    backfill(workspace, pages, stages.run_arriving_pages, ascending_by="run_id")
    publish_workspace(workspace, destination)
    return listing_states(partial(load_published, spark, destination), first_new_id)


def stream_latest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream out-of-order captures and return the latest usable capture for each URL."""
    workspace = Workspace.temporary(spark)
    backfill(
        workspace,
        read_input(spark, data_dir, "detail_pages"),
        monitors.track_latest_captures,
    )
    return (
        monitors.latest_captures(workspace)
        .read()
        .withColumn("html_sha256", sha256("html"))
        .drop("html")
    )


def stream_retry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and return each link's retry state."""
    workspace = Workspace.temporary(spark)
    backfill(
        workspace, read_input(spark, data_dir, "fetch_attempts"), monitors.track_retries
    )
    return monitors.retry_states(workspace).drop("next_try_at")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and return the crawlers' hourly throughput and failure rate."""
    workspace = Workspace.temporary(spark)
    backfill(
        workspace,
        read_input(spark, data_dir, "fetch_attempts"),
        monitors.track_fetch_health,
    )
    return monitors.fetch_health(workspace).read()
