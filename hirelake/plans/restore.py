"""Restore a workspace from published datasets to resume processing in another environment."""

from pyspark.sql import functions as F

from hirelake.concurrency import run_concurrently
from hirelake.operators.keyed import union_all
from hirelake.operators.listings import with_posting_ids
from hirelake.plans.workspace import Workspace, to_merged_schema
from hirelake.sources import publishing
from hirelake.sources.listing_csv import with_record_order
from hirelake.sources.scratch import intermediate_tables


@intermediate_tables()
def restore_workspace(workspace: Workspace, source: str) -> None:
    """Overwrite the listings table and the store with the datasets published at ``source``.

    Nothing is written if either is missing. Published listings have no run ids, so they are restored
    as run 0, keep their published order and sort before anything merged later. Postings that another
    tool published without an id are assigned the next available ids.
    """
    spark = workspace.spark
    listings = with_record_order(
        publishing.load_published(spark, source, publishing.LISTINGS)
    )
    listings = to_merged_schema(
        listings.withColumns({"run_id": F.lit(0), "page_no": F.lit(0)}), "table"
    )
    postings = publishing.load_published(spark, source, publishing.POSTINGS)
    without_ids = postings.filter(F.isnull("posting_id")).drop("posting_id")
    if not without_ids.isEmpty():
        postings = union_all(
            postings.dropna(subset="posting_id"),
            with_posting_ids(without_ids, postings, []),
        )
    run_concurrently(
        spark,
        lambda: workspace.store.replace(postings),
        lambda: workspace.listings.replace(listings),
    )
