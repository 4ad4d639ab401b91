"""Extract descriptions, bullet lists and job facts from posting detail pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import format_listing_date, parse_listing_date
from hirelake.functions.text import empty_to_null, split_lines, strip_text
from hirelake.operators.extraction import (
    Reader,
    all_matches,
    extract,
    first,
    first_with_path_no,
    record,
    tag_name,
    text,
)
from hirelake.schemas import LISTING_KEY, PARSED_POSTINGS

# A single element path, or fallback paths tried in order until one matches.
Paths = str | Sequence[str]

# Locations of the description, applicant count and job facts on the job site's detail pages.
DESCRIPTION_PATH = (
    "#main-content"
    " > section.core-rail.mx-auto.papabear:w-core-rail-width.mamabear:max-w-[790px].babybear:max-w-[790px]"
    " > div > div > section.core-section-container.my-3.description > div > div > section > div"
)
APPLICANT_NOTE = first("span.applicant-count", text())
FACTS = first(
    "ul.job-facts",
    all_matches("li", record(name=first("h3", text()), value=first("span", text()))),
)

_APPLICANTS_PATTERN = (
    r"\A(?:Over |Under )?([0-9]{1,3}(?:,[0-9]{3})++|[0-9]++) applicants\z"
)
_TEXT = text("\n")
_LISTS = all_matches("ul", _TEXT)


def content_text(path: Paths = DESCRIPTION_PATH) -> Reader:
    """Read the text nodes of the first element matching ``path``, joined by newlines."""
    return first(path, _TEXT)


def content_lists(path: Paths = DESCRIPTION_PATH) -> Reader:
    """Read the text of each ``ul`` in the first match of ``path``. Nested lists also appear in their parent's text."""
    return first(path, _LISTS)


def content_tag(path: Paths = DESCRIPTION_PATH) -> Reader:
    """Read the tag name of the first element matching ``path``, or null if there is none."""
    return first(path, tag_name())


def description_text(postings: DataFrame, path: Paths = DESCRIPTION_PATH) -> DataFrame:
    """Replace ``posting_html`` with ``raw_text`` and an ``error`` column that flags missing descriptions."""
    descriptions = extract(postings, "posting_html", raw_text=content_text(path))
    return descriptions.withColumn(
        "error", F.when(F.isnull("raw_text"), "no_description")
    )


def extract_bullet_list_lines(
    postings: DataFrame, path: Paths = DESCRIPTION_PATH
) -> DataFrame:
    """Replace ``posting_html`` with ``parsed_lists``: one array of lines per list in the description."""
    lists = extract(postings, "posting_html", parsed_lists=content_lists(path))
    return lists.withColumn("parsed_lists", F.transform("parsed_lists", split_lines))


def parse_stored_pages(
    postings: DataFrame, path: Paths = DESCRIPTION_PATH
) -> DataFrame:
    """Parse raw postings into ``raw_text``, ``lists``, ``path_no``, a normalized date and any ``error``."""
    parsed = extract(
        postings,
        "posting_html",
        content=first_with_path_no(path, record(raw_text=_TEXT, lists=_LISTS)),
    )
    return parsed.select(
        "posting_id",
        "link",
        *[
            empty_to_null(name).alias(name)
            for name in LISTING_KEY
            if name != "listing_date"
        ],
        format_listing_date(parse_listing_date("listing_date")).alias("listing_date"),
        "content.value.raw_text",
        "content.value.lists",
        "content.path_no",
        F.when(F.isnull("content"), "no_description")
        .when(has_bad_date(), "bad_date")
        .alias("error"),
    )


def has_bad_date() -> Column:
    """Check whether ``listing_date`` is present but cannot be parsed. Missing dates are not flagged."""
    return (
        empty_to_null("listing_date").isNotNull()
        & parse_listing_date("listing_date").isNull()
    )


def split_parent_child(valid_postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into one parent row per posting and one child row per list, or one null child row if it has no lists."""
    lists = F.posexplode_outer("lists").alias("list_pos", "parsed_lists")
    return valid_postings.select(PARSED_POSTINGS.names), valid_postings.select(
        "posting_id", "link", lists
    )


def with_list_count(
    parents: DataFrame, children: DataFrame, join_key: str = "posting_id"
) -> DataFrame:
    """Add ``list_count``, the number of lists in the child table for each parent."""
    counts = children.groupBy(join_key).agg(
        F.count("list_pos").cast("int").alias("list_count")
    )
    return parents.join(counts, join_key, "left").fillna(0, "list_count")


def parse_applicant_note(note: Column | str) -> dict[str, Column]:
    """Parse the applicant note into ``applicants`` and ``applicants_bound`` (exact, over or under)."""
    note = strip_text(note)
    count = F.translate(
        F.regexp_extract(note, _APPLICANTS_PATTERN, 1), ",", ""
    ).try_cast("bigint")
    bound = (
        F.when(note.startswith("Over"), "over")
        .when(note.startswith("Under"), "under")
        .otherwise("exact")
    )
    return {"applicants": count, "applicants_bound": F.when(count.isNotNull(), bound)}


def get_fact_value(facts: Column | str, name: str) -> Column:
    """Return the value of the first :data:`FACTS` entry called ``name``, or null if it is missing or empty."""
    entries = F.filter(facts, lambda entry: strip_text(entry["name"]) == name)
    return empty_to_null(strip_text(F.get(entries, 0)["value"]))


def posting_facts(postings: DataFrame) -> DataFrame:
    """Replace ``posting_html`` with the extracted applicant count, seniority and employment type."""
    extracted = extract(postings, "posting_html", note=APPLICANT_NOTE, facts=FACTS)
    fact_columns = {
        "seniority": get_fact_value("facts", "Seniority"),
        "employment": get_fact_value("facts", "Employment"),
    }
    return extracted.withColumns(parse_applicant_note("note") | fact_columns).drop(
        "note", "facts"
    )
