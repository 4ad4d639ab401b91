"""Reports on the datasets written by the pipeline stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import sha256
from hirelake.operators.keyed import join_on, union_all
from hirelake.operators.listings import blanks_to_null
from hirelake.operators.ordered import number_rows
from hirelake.operators.postings import with_list_count
from hirelake.operators.skew import skew_join
from hirelake.reports.duplicates import audit_keys
from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS
from hirelake.sources.listing_csv import with_record_order
from hirelake.sources.publishing import (
    BULLET_LISTS,
    LISTINGS,
    PARSED_POSTINGS,
    POSTINGS,
    Dataset,
)

# Reads a dataset from a published destination or a workspace.
Loader = Callable[[Dataset], DataFrame]


def audit_datasets(load: Loader) -> DataFrame:
    """Audit candidate keys in the listings, stored postings and parsed postings to show where duplicates arise."""
    datasets = (LISTINGS, POSTINGS, PARSED_POSTINGS)
    audits = {
        dataset.name: audit_keys(blanks_to_null(load(dataset))) for dataset in datasets
    }
    return union_all(
        *[
            audit.select(F.lit(name).alias("dataset"), "*")
            for name, audit in audits.items()
        ]
    )


def numbered_listings(load: Loader, first_new_id: int) -> DataFrame:
    """Add the row number ``list_no`` to published listings and left join postings with ID >= ``first_new_id``."""
    numbered = number_rows(
        with_record_order(load(LISTINGS)), ["file_path", "record_no"], "list_no"
    )
    new_postings = _new_postings(load, first_new_id).drop("link")
    return join_on(numbered, new_postings, LISTING_KEY, "left").select(
        "list_no", *LISTING_COLUMNS, "posting_id", "html_sha256"
    )


def listing_states(load: Loader, first_new_id: int) -> DataFrame:
    """Label listings as ``known`` (stored before ``first_new_id``), ``collected`` (with the new posting) or ``pending``."""
    known = (
        load(POSTINGS)
        .filter(F.col("posting_id") < first_new_id)
        .select(*LISTING_KEY, F.lit("known").alias("state"))
    )
    parsed = with_list_count(load(PARSED_POSTINGS), load(BULLET_LISTS)).select(
        "posting_id", "raw_text", "list_count"
    )
    new_postings = (
        _new_postings(load, first_new_id)
        .drop("link")
        .join(parsed, "posting_id", "left")
    )
    states = union_all(
        known.distinct(), new_postings.withColumn("state", F.lit("collected"))
    )
    return join_on(
        load(LISTINGS).select(*LISTING_COLUMNS), states, LISTING_KEY, "left"
    ).fillna("pending", "state")


def posting_files(
    load: Loader,
    first_new_id: int,
    listings: DataFrame,
    result_pages: DataFrame,
    detail_pages: DataFrame,
) -> DataFrame:
    """Return postings with ID >= ``first_new_id``, with their result page file, detail page file and description."""
    page_key = ["run_id", "page_no"]
    list_files = result_pages.groupBy(page_key).agg(
        F.min("file_name").alias("list_file")
    )
    cards = (
        listings.filter("merge_no > 0")
        .join(list_files, page_key)
        .select(*LISTING_KEY, "list_file")
    )
    page_files = detail_pages.groupBy(sha256("html").alias("html_sha256")).agg(
        F.min("file_name").alias("page_file")
    )
    lineage = skew_join(
        _new_postings(load, first_new_id), page_files, ["html_sha256"], "left"
    )
    lineage = join_on(lineage, cards, LISTING_KEY, "left")
    descriptions = load(PARSED_POSTINGS).select("posting_id", "raw_text")
    return lineage.join(descriptions, "posting_id", "left").select(
        "posting_id", *LISTING_COLUMNS, "list_file", "page_file", "raw_text"
    )


def _new_postings(load: Loader, first_new_id: int) -> DataFrame:
    new_postings = load(POSTINGS).filter(F.col("posting_id") >= first_new_id)
    return new_postings.select(
        "posting_id", *LISTING_COLUMNS, sha256("posting_html").alias("html_sha256")
    )
