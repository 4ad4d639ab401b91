"""Deduplicate job card sightings into listings and find the listings pending collection.

A sighting is one job card observed in one crawl. A listing is the first sighting of a key; keys are
compared with exact, null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import parse_listing_date
from hirelake.functions.text import empty_to_null
from hirelake.operators.keyed import first_per_key, first_per_new_key
from hirelake.operators.ordered import number_rows
from hirelake.operators.postings import has_bad_date
from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS, SIGHTING_ORDER


def blanks_to_null(
    rows: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Convert empty listing values to null so that a card still matches after a CSV round trip."""
    return rows.withColumns({name: empty_to_null(name) for name in columns})


def select_listing_keys(rows: DataFrame) -> DataFrame:
    """Select the key columns of sightings or postings, normalized for comparison."""
    return blanks_to_null(rows.select(*LISTING_KEY), LISTING_KEY)


def without_errors(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``error`` is null and drop that column."""
    return rows.filter(F.isnull("error")).drop("error")


def get_first_sightings(
    sightings: DataFrame, order_by: Sequence[str] = SIGHTING_ORDER
) -> DataFrame:
    """Return the first sighting of each listing key, including that sighting's link."""
    return first_per_key(blanks_to_null(sightings), LISTING_KEY, order_by)


def get_pending_listings(
    sightings: DataFrame, store: DataFrame, order_by: Sequence[str] = SIGHTING_ORDER
) -> DataFrame:
    """Return listings whose key is not in the store. Links are not compared and no HTML is read."""
    return first_per_new_key(
        blanks_to_null(sightings), select_listing_keys(store), LISTING_KEY, order_by
    )


def next_posting_id(store: DataFrame) -> int:
    """Return the highest stored ID plus one, or 1 if the store is empty. Gaps are not filled."""
    return store.agg(F.coalesce(F.max("posting_id"), F.lit(0)) + 1).first()[0]


def with_posting_ids(
    listings: DataFrame, store: DataFrame, order_by: Sequence[str] = SIGHTING_ORDER
) -> DataFrame:
    """Assign consecutive IDs ordered by ``order_by``, starting after the store's highest ``posting_id``."""
    return assign_posting_ids_from(listings, next_posting_id(store), order_by)


def assign_posting_ids_from(
    listings: DataFrame, first_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Add consecutive ``posting_id`` values ordered by ``order_by``, starting at ``first_id``."""
    return number_rows(
        listings, [*order_by, *LISTING_COLUMNS], "posting_id", start=first_id
    )


def check_listings(sightings: DataFrame) -> DataFrame:
    """Add ``listed_at`` and an ``error`` (``no_link``, ``bad_date``) for rows that would fail downstream."""
    error = F.when(F.isnull("link"), "no_link").when(has_bad_date(), "bad_date")
    return blanks_to_null(sightings).withColumns(
        {"listed_at": parse_listing_date("listing_date"), "error": error}
    )
