"""Stage 1: ingest results pages and run files into the merged listings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.concurrency import run_concurrently
from hirelake.operators.cards import JOB_CARDS, CardLayout, listing_cards
from hirelake.operators.keyed import first_per_key, aggregate_by_key, union_all
from hirelake.operators.listings import check_listings
from hirelake.plans.publish import publish_workspace
from hirelake.plans.quarantine import quarantine_rejected, split_rejected
from hirelake.plans.run_files import save_runs
from hirelake.plans.workspace import (
    MERGED_ORDER,
    Workspace,
    to_merged_schema,
    source_name,
)
from hirelake.schemas import LISTING_KEY, SIGHTINGS
from hirelake.sources import publishing
from hirelake.sources.folders import small_files_conf, read_page_captures
from hirelake.sources.inputs import conform_to_schema
from hirelake.sources.listing_csv import parse_run_files
from hirelake.sources.scratch import intermediate_tables, materialize


@intermediate_tables()
def ingest_pages(
    workspace: Workspace,
    result_pages: DataFrame,
    destination: str,
    *,
    strict: bool = False,
    layout: CardLayout = JOB_CARDS,
) -> None:
    """Extract cards from ``result_pages``, archive them by run, merge them and publish the listings."""
    cards = quarantine_rejected(
        listing_cards(result_pages, layout), workspace.rejected_cards, strict
    )
    run_concurrently(
        workspace.spark,
        lambda: save_runs(workspace, cards),
        lambda: merge_sightings(workspace, cards, "page"),
    )
    publish_workspace(workspace, destination, publishing.LISTINGS)


@intermediate_tables()
def merge_run_files(
    workspace: Workspace, run_files: DataFrame, *, strict: bool = False
) -> None:
    """Merge valid records from crawler CSV files into the listings table and quarantine malformed ones."""
    records = quarantine_rejected(
        parse_run_files(run_files), workspace.rejected_records, strict
    )
    merge_sightings(workspace, records, "file")


def merge_sightings(workspace: Workspace, sightings: DataFrame, source: str) -> None:
    """Insert the first sighting of each key that is not yet in the listings table.

    Existing rows take precedence even over sightings from an earlier run, so a listing's link never
    changes and the merge is idempotent.
    """
    batch = to_merged_schema(
        sightings, source, merge_no=workspace.listings.next_commit_no()
    )
    workspace.listings.replace(
        first_per_key(
            union_all(workspace.listings.read(), batch), LISTING_KEY, MERGED_ORDER
        )
    )


def union_sightings(
    history: DataFrame, records: DataFrame, cards: DataFrame
) -> DataFrame:
    """Union the history, run-file records and cards in the merged listings schema, without deduplicating."""
    return union_all(
        to_merged_schema(history, "table"),
        to_merged_schema(records, "file"),
        to_merged_schema(cards, "page"),
    )


def rebuild_listings(
    workspace: Workspace,
    history: DataFrame,
    run_files: DataFrame,
    result_pages: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the listings table from all saved runs, so that late-arriving runs are ordered correctly.

    Returns the new listings with their ``source`` and ``run_count``, the number of runs each appeared in.
    """
    records = quarantine_rejected(
        parse_run_files(run_files), workspace.rejected_records, strict
    )
    cards = quarantine_rejected(
        listing_cards(result_pages), workspace.rejected_cards, strict
    )
    sightings = union_sightings(history, records, cards)
    per_run = aggregate_by_key(
        sightings,
        [*LISTING_KEY, "run_id"],
        first=F.min(F.struct(*MERGED_ORDER, "link")),
    )
    rebuilt = aggregate_by_key(
        per_run, LISTING_KEY, first=F.min("first"), run_count=F.count("*")
    )
    rebuilt = materialize(rebuilt.select(*LISTING_KEY, "first.*", "run_count"))
    workspace.listings.replace(rebuilt)
    return rebuilt.withColumn("source", source_name())


def validate_sightings(
    workspace: Workspace, sightings: DataFrame, *, strict: bool = False
) -> None:
    """Deduplicate sightings, parse their dates and write valid and rejected rows to separate tables."""
    valid, rejected = split_rejected(
        check_listings(conform_to_schema(sightings, SIGHTINGS).distinct()), strict
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.valid_listings.replace(valid),
        lambda: workspace.rejected_listings.replace(rejected),
    )


def load_captures(workspace: Workspace, folder: str) -> None:
    """Load a folder of saved results pages into the page table, which is far cheaper to scan."""
    with small_files_conf(workspace.spark):
        workspace.result_pages.replace(
            read_page_captures(workspace.spark, folder).hint("rebalance")
        )
