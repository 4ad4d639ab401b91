"""Queries for the ingest, collect and parse stages and their table maintenance jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import sha256
from hirelake.operators.cards import listing_cards
from hirelake.operators.keyed import union_all
from hirelake.operators.listings import next_posting_id, without_errors
from hirelake.operators.postings import DESCRIPTION_PATH, with_list_count
from hirelake.plans import collect, ingest, parse, upserts
from hirelake.plans.stages import run_stages
from hirelake.plans.workspace import Workspace, source_name
from hirelake.reports.published import audit_datasets
from hirelake.reports.quality import outcomes_per_input
from hirelake.reports.store import listing_progress
from hirelake.schemas import LISTING_COLUMNS, SIGHTING_ORDER
from hirelake.sources import publishing
from hirelake.sources.inputs import read_input, read_inputs
from hirelake.sources.listing_csv import parse_run_files
from hirelake.sources.scratch import scratch_folder

# The site's alternate layout wraps the description in an <article> element.
ARTICLE_PATH = DESCRIPTION_PATH.removesuffix(" > div") + " > article > div"


def page_hash() -> Column:
    """Return the ``html_sha256`` column, used in place of the page HTML in query results."""
    return sha256("posting_html").alias("html_sha256")


def read_merged_listings(workspace: Workspace) -> DataFrame:
    """Read the merged listings, setting ``is_new`` for those not in the initial history."""
    return workspace.listings.read().select(
        *LISTING_COLUMNS, *SIGHTING_ORDER, (F.col("merge_no") > 0).alias("is_new")
    )


def create_seeded_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace seeded with the listing history and posting store in ``data_dir``."""
    history, store = read_inputs(spark, data_dir, "listing_runs", "raw_postings")
    return Workspace.temporary(spark, history=history, store=store)


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one: ingest the captured results pages into the history and return the merged listings."""
    workspace = Workspace.temporary(
        spark, history=read_input(spark, data_dir, "listing_runs")
    )
    ingest.ingest_pages(
        workspace,
        read_input(spark, data_dir, "result_pages"),
        scratch_folder(spark, "published"),
    )
    return read_merged_listings(workspace)


def collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage two: store each pending listing that has a captured page and return all stored postings."""
    workspace = create_seeded_workspace(spark, data_dir)
    destination = scratch_folder(spark, "published")
    is_new = (F.col("posting_id") >= next_posting_id(workspace.store.read())).alias(
        "is_new"
    )
    collect.collect_pages(
        workspace, read_input(spark, data_dir, "detail_pages"), destination
    )
    published = publishing.load_published(spark, destination, publishing.POSTINGS)
    return published.select("posting_id", *LISTING_COLUMNS, page_hash(), is_new)


def _parsed_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.temporary(
        spark, store=read_input(spark, data_dir, "raw_postings")
    )
    parse.parse_store(workspace, scratch_folder(spark, "published"))
    return workspace


def parse_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage three and return one row per accepted posting, with its description text and normalised date."""
    return _parsed_workspace(spark, data_dir).parsed.read()


def parse_bullet_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage three and return its child table, with one row per bullet list of each accepted posting."""
    return _parsed_workspace(spark, data_dir).bullet_lists.read()


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on top of the existing history and store, and return the parsed postings."""
    workspace = create_seeded_workspace(spark, data_dir)
    run_stages(workspace, data_dir, scratch_folder(spark, "published"))
    new_flags = workspace.store.read_with_commit_no().select(
        "posting_id", (F.col("commit_no") > 0).alias("is_new")
    )
    return with_list_count(workspace.parsed.read(), workspace.bullet_lists.read()).join(
        new_flags, "posting_id"
    )


def recover_changed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse quarantined postings with a fallback selector and label each stored posting kept, recovered or rejected."""
    workspace = Workspace.temporary(
        spark, store=read_input(spark, data_dir, "raw_postings")
    )
    load = partial(
        publishing.load_published,
        spark,
        destination := scratch_folder(spark, "published"),
    )
    parse.parse_store(workspace, destination)
    reparsed = parse.recover_rejected(
        workspace, destination, [DESCRIPTION_PATH, ARTICLE_PATH]
    )
    outcomes = reparsed.withColumn(
        "state", F.when(F.isnull("error"), "recovered").otherwise("rejected")
    )
    published = with_list_count(
        load(publishing.PARSED_POSTINGS), load(publishing.BULLET_LISTS)
    ).drop("link")
    joined = (
        workspace.store.read()
        .join(outcomes, "posting_id", "left")
        .join(published, "posting_id", "left")
    )
    state = F.coalesce("state", F.lit("kept"))
    path_no = F.when(F.isnull("state"), 1).otherwise(F.col("path_no"))
    return joined.select(
        "posting_id",
        "link",
        state.alias("state"),
        path_no.alias("path_no"),
        "raw_text",
        "list_count",
    )


def audit_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages and audit candidate keys on the published listings, raw postings and parsed postings."""
    run_stages(
        create_seeded_workspace(spark, data_dir),
        data_dir,
        destination := scratch_folder(spark, "published"),
    )
    return audit_datasets(partial(publishing.load_published, spark, destination))


def first_run_from_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on an empty workspace and report each listing's progress through the pipeline."""
    workspace = Workspace.temporary(spark)
    run_stages(workspace, data_dir, scratch_folder(spark, "published"))
    parsed = with_list_count(workspace.parsed.read(), workspace.bullet_lists.read())
    return listing_progress(workspace.listings.read(), workspace.store.read(), parsed)


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop collection halfway, resume it, and return the postings added by each session."""
    workspace = create_seeded_workspace(spark, data_dir)
    captures = read_input(spark, data_dir, "detail_pages")
    collect.store_pending(
        workspace.store, workspace.listings.read(), captures, share=0.5
    )
    collect.store_pending(workspace.store, workspace.listings.read(), captures)
    new_postings = workspace.store.read_with_commit_no().filter("commit_no > 0")
    return new_postings.select(
        "posting_id",
        *LISTING_COLUMNS,
        page_hash(),
        F.col("commit_no").alias("session_no"),
    )


def merge_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawler run files into the history and return the merged listings."""
    workspace = Workspace.temporary(
        spark, history=read_input(spark, data_dir, "listing_runs")
    )
    ingest.merge_run_files(workspace, read_input(spark, data_dir, "listing_files"))
    return workspace.listings.read().select(
        *LISTING_COLUMNS, "run_id", "pos", "file_path"
    )


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all parseable sightings from the history, run files and results pages without deduplicating."""
    history, run_files, pages = read_inputs(
        spark, data_dir, "listing_runs", "listing_files", "result_pages"
    )
    sightings = ingest.union_sightings(
        history,
        *map(without_errors, (parse_run_files(run_files), listing_cards(pages))),
    )
    return sightings.select(
        *LISTING_COLUMNS, *SIGHTING_ORDER, "file_path", source_name().alias("source")
    )


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the merged listings from all runs in run order, regardless of source."""
    runs = read_inputs(spark, data_dir, "listing_runs", "listing_files", "result_pages")
    return ingest.rebuild_listings(Workspace.temporary(spark), *runs).select(
        *LISTING_COLUMNS, "run_id", "source", "run_count"
    )


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of valid and quarantined sightings, with typed dates and rejection reasons."""
    workspace = Workspace.temporary(spark)
    ingest.validate_sightings(workspace, read_input(spark, data_dir, "listing_runs"))
    return union_all(
        workspace.valid_listings.read(), workspace.rejected_listings.read()
    )


def input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each input that would be accepted or rejected, by rejection reason."""
    tables = read_inputs(
        spark, data_dir, "listing_runs", "listing_files", "result_pages", "raw_postings"
    )
    return outcomes_per_input(*tables)


def compact_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the posting store and return it with each page's size and hash."""
    workspace = Workspace.temporary(
        spark, store=read_input(spark, data_dir, "raw_postings")
    )
    collect.compact_store(workspace)
    html_bytes = F.octet_length("posting_html").cast("bigint").alias("html_bytes")
    return workspace.compacted.read().select(
        "posting_id", *LISTING_COLUMNS, html_bytes, page_hash()
    )


def repair_failed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored postings that have no description and return each with its replacement capture, if any."""
    workspace = Workspace.temporary(
        spark, store=read_input(spark, data_dir, "raw_postings")
    )
    return collect.repair_store(workspace, read_input(spark, data_dir, "detail_pages"))


def upsert_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the results pages into the historical state and return each listing's first and latest sighting."""
    workspace = Workspace.temporary(spark)
    upserts.start_listing_state(workspace, read_input(spark, data_dir, "listing_runs"))
    upserts.update_listing_state(workspace, read_input(spark, data_dir, "result_pages"))
    return workspace.listing_state.read().drop("last_page_no", "last_pos")


def upsert_parsed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored postings, upsert them into the archive, and return one posting per link."""
    workspace = Workspace.temporary(spark)
    upserts.start_postings_by_link(
        workspace, *read_inputs(spark, data_dir, "archived_postings", "archived_lists")
    )
    upserts.upsert_postings_by_link(
        workspace, read_input(spark, data_dir, "raw_postings")
    )
    merged = with_list_count(
        workspace.postings_by_link.read(), workspace.lists_by_link.read(), "link"
    )
    return merged.select(*LISTING_COLUMNS, "raw_text", "list_count", "change")
