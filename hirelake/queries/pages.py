"""Queries that extract and analyse content from captured pages."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.learning.layout import propose_description_paths
from hirelake.operators import bullets, postings
from hirelake.operators.cards import CardLayout, extract_cards, listing_cards
from hirelake.operators.extraction import attribute, extract, first, record, text
from hirelake.reports import captures
from hirelake.sources.inputs import read_input, read_inputs

NAVIGATION_LINKS = CardLayout(
    list_path=("nav", "ul"),
    fields=first("a", record(link=attribute("href"), label=text())),
    stripped=("label",),
)


def _read_stored_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_postings").select(
        "posting_id", *columns, "posting_html"
    )


def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per job card from the results pages, flagging malformed cards and pages."""
    return listing_cards(read_input(spark, data_dir, "result_pages"))


def extract_description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the job description text from each stored page."""
    return postings.description_text(_read_stored_pages(spark, data_dir, "link"))


def extract_bullet_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each posting's bullet lists as arrays of lines."""
    return postings.extract_bullet_list_lines(
        _read_stored_pages(spark, data_dir, "link")
    )


def extract_custom_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article text and navigation lists from generic web pages using custom selectors."""
    pages = read_input(spark, data_dir, "pages")
    return extract(
        pages,
        "html",
        raw_text=postings.content_text("article"),
        nav_lists=postings.content_lists("nav"),
    )


def extract_custom_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation links from generic web pages using a custom card layout."""
    return extract_cards(
        read_input(spark, data_dir, "pages").select("page_id", "html"), NAVIGATION_LINKS
    )


def extract_posting_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the applicant count, seniority and employment type from each stored page."""
    return postings.posting_facts(_read_stored_pages(spark, data_dir))


def bullets_with_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per description bullet, with the heading of its list."""
    return bullets.bullets_with_headings(_read_stored_pages(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures with no description per day and flag days when their rate spikes."""
    return captures.unmatched_per_day(read_input(spark, data_dir, "detail_pages"))


def relearn_description_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate description selectors and their support for pages whose layout has changed."""
    raw_postings, detail_pages = read_inputs(
        spark, data_dir, "raw_postings", "detail_pages"
    )
    return propose_description_paths(
        detail_pages.select("html").union(raw_postings.select("posting_html"))
    )


def description_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's description revisions with counts of changed lines."""
    return captures.revisions(read_input(spark, data_dir, "detail_pages"))


def applicant_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute applicants gained per day for each posting captured more than once."""
    return captures.applicant_rates(read_input(spark, data_dir, "detail_pages"))
