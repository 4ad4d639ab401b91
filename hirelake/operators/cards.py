"""Extract job cards from captured search results pages."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.functions.text import strip_text
from hirelake.operators.extraction import (
    Reader,
    attribute,
    all_matches,
    extract,
    first,
    record,
    text,
)


@dataclass(frozen=True)
class CardLayout:
    """The location of a site's card list and the fields to extract from each card."""

    list_path: tuple[str, ...]
    """Element paths to the list, each resolved within the first match of the previous path."""
    fields: Reader
    """A record reader applied to every ``li`` in the list. Its leaf fields become the output columns."""
    stripped: tuple[str, ...] = ()
    """Fields to strip of leading and trailing whitespace."""


# Selectors for the job site's search results pages.
JOB_CARDS = CardLayout(
    list_path=("ul.jobs-search__results-list",),
    fields=record(
        link=first("a", attribute("href")),
        info=first(
            "div.base-search-card__info",
            record(
                job_title=first("h3", text()),
                company_name=first("h4", text()),
                location=first("span", text()),
                listing_date=first("time", attribute("datetime")),
            ),
        ),
    ),
    stripped=("job_title", "company_name", "location"),
)


def extract_cards(
    pages: DataFrame, layout: CardLayout = JOB_CARDS, *, once_per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per card in ``html``, with the page's other columns, ``pos``, the card fields and ``error``.

    A card missing any field gets the error ``bad_card`` and all-null fields; a page without the list yields
    one row with the error ``no_list``. Pages are deduplicated on the ``once_per`` columns after parsing,
    so the shuffle carries the parsed cards rather than the HTML.
    """
    reader = all_matches("li", layout.fields)
    for path in reversed(layout.list_path):
        reader = first(path, reader)
    parsed_pages = extract(pages, "html", cards=reader)
    if once_per:
        parsed_pages = parsed_pages.dropDuplicates(list(once_per))

    page_columns = pages.drop("html").columns
    cards = parsed_pages.filter(F.isnull("cards") | (F.size("cards") > 0)).select(
        *page_columns, F.posexplode_outer("cards").alias("pos", "card")
    )
    values = dict(_iter_leaf_fields(F.col("card"), layout.fields.data_type))
    is_complete = ~F.greatest(
        F.lit(False), *[value.isNull() for value in values.values()]
    )
    fields = [
        F.when(
            is_complete, strip_text(value) if name in layout.stripped else value
        ).alias(name)
        for name, value in values.items()
    ]
    error = F.when(F.isnull("pos"), "no_list").when(~is_complete, "bad_card")
    return cards.select(*page_columns, "pos", *fields, error.alias("error"))


def listing_cards(result_pages: DataFrame, layout: CardLayout = JOB_CARDS) -> DataFrame:
    """Extract cards from captured results pages, deduplicating pages on ``run_id`` and ``page_no``."""
    page_key = ("run_id", "page_no")
    return extract_cards(
        result_pages.select(*page_key, "html"), layout, once_per=page_key
    )


def _iter_leaf_fields(
    struct: Column, data_type: StructType
) -> Iterator[tuple[str, Column]]:
    for field in data_type:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(struct[field.name], field.dataType)
        else:
            yield field.name, struct[field.name]
