"""Queries for run files, exports and published datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.concurrency import run_concurrently
from hirelake.operators.listings import get_first_sightings, next_posting_id
from hirelake.plans import run_files
from hirelake.plans.restore import restore_workspace
from hirelake.plans.stages import run_stages
from hirelake.plans.workspace import Workspace
from hirelake.reports.published import numbered_listings
from hirelake.reports.store import stored_per_listing
from hirelake.schemas import SIGHTING_ORDER
from hirelake.sources import publishing
from hirelake.sources.inputs import read_input, read_inputs
from hirelake.sources.listing_csv import parse_run_files
from hirelake.sources.scratch import materialize, scratch_folder

_DATASET_INPUTS = {
    publishing.LISTINGS: "listing_runs",
    publishing.POSTINGS: "raw_postings",
    publishing.PARSED_POSTINGS: "archived_postings",
    publishing.BULLET_LISTS: "archived_lists",
}


def _publish_inputs(
    spark: SparkSession, data_dir: str, *datasets: publishing.Dataset
) -> str:
    destination = scratch_folder(spark, "published")

    def publish_dataset(dataset: publishing.Dataset) -> None:
        df = read_input(spark, data_dir, _DATASET_INPUTS[dataset])
        if dataset is publishing.LISTINGS:
            df = materialize(get_first_sightings(df)).orderBy(*SIGHTING_ORDER)
        publishing.publish(df, destination, dataset)

    run_concurrently(
        spark, *[partial(publish_dataset, dataset) for dataset in datasets]
    )
    return destination


def scan_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crawler run files, keeping duplicates and flagging malformed records."""
    return parse_run_files(read_input(spark, data_dir, "listing_files"))


def append_listing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly captured runs and return the output file and card count for each."""
    workspace = Workspace.temporary(spark)
    run_files.append_runs(
        workspace, *read_inputs(spark, data_dir, "result_pages", "listing_files")
    )
    return run_files.describe_appended_runs(workspace)


def next_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available file number and name for each run folder and the posting store."""
    return run_files.next_file_numbers(
        *read_inputs(spark, data_dir, "listing_files", "raw_postings")
    )


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings in the crawler CSV format and read them back."""
    return publishing.load_published(
        spark,
        _publish_inputs(spark, data_dir, publishing.LISTINGS),
        publishing.LISTINGS,
    )


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four datasets and return their row and link counts."""
    return publishing.describe_published(
        spark, _publish_inputs(spark, data_dir, *publishing.DATASETS)
    )


def restore_published_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore published datasets into an empty workspace and return each listing with its stored page."""
    workspace = Workspace.temporary(spark)
    restore_workspace(
        workspace,
        _publish_inputs(spark, data_dir, publishing.LISTINGS, publishing.POSTINGS),
    )
    return stored_per_listing(workspace.listings.read(), workspace.store.read())


def continue_after_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and collect on a restored workspace and return the numbered listings with their new postings."""
    workspace = Workspace.temporary(spark)
    restore_workspace(
        workspace,
        destination := _publish_inputs(
            spark, data_dir, publishing.LISTINGS, publishing.POSTINGS
        ),
    )
    first_new_id = next_posting_id(workspace.store.read())
    run_stages(workspace, data_dir, destination, ["ingest", "collect"])
    return numbered_listings(
        partial(publishing.load_published, spark, destination), first_new_id
    )
