"""Publish workspace tables as datasets for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame

from hirelake.concurrency import run_concurrently
from hirelake.operators.keyed import first_per_key
from hirelake.plans.workspace import MERGED_ORDER, Workspace
from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS
from hirelake.sources import publishing
from hirelake.sources.publishing import Dataset


def dataset_rows(workspace: Workspace, dataset: Dataset) -> DataFrame:
    """Return the rows to publish for ``dataset``.

    Listings are sorted in merge order, which a restored workspace preserves. The store is compacted.
    """
    if dataset is publishing.LISTINGS:
        listings = workspace.listings.read()
        listings = (
            listings
            if workspace.listings.live_commits()
            else first_per_key(listings, LISTING_KEY, MERGED_ORDER)
        )
        return listings.orderBy(*MERGED_ORDER, *LISTING_COLUMNS)
    if dataset is publishing.POSTINGS:
        return workspace.collected_postings().hint("rebalance", "posting_id")
    return (
        workspace.parsed
        if dataset is publishing.PARSED_POSTINGS
        else workspace.bullet_lists
    ).read()


def publish_workspace(
    workspace: Workspace, destination: str, *datasets: Dataset
) -> None:
    """Publish ``datasets`` (all four by default) from the current workspace state, without running any stage."""

    def publish(dataset: Dataset) -> None:
        publishing.publish(dataset_rows(workspace, dataset), destination, dataset)

    run_concurrently(
        workspace.spark,
        *[partial(publish, dataset) for dataset in datasets or publishing.DATASETS]
    )
