"""Extract bullet points and their list headings from job descriptions."""

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hirelake.functions.text import tidy_text
from hirelake.operators.extraction import Reader, extract, first
from hirelake.operators.markup import Page, parse_element_path
from hirelake.operators.postings import DESCRIPTION_PATH
from hirelake.schemas import INT, TEXT, schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LIST_TAGS = ("ul", "ol")
_ITEM_PATH = parse_element_path("> li")


def bullets_with_headings(
    postings: DataFrame, path: str = DESCRIPTION_PATH
) -> DataFrame:
    """Return one row per ``li`` that is a direct child of a ``ul`` in the description.

    ``heading`` is the closest preceding text outside any list, ``depth`` is the number of enclosing
    lists around the ``ul``, and ``bullet`` is the item's text, excluding nested lists.
    """
    list_reader = Reader(
        ArrayType(schema(depth=INT, heading=TEXT, bullets=ArrayType(TEXT))),
        _extract_lists,
    )
    extracted = extract(
        postings.select("posting_id", "posting_html"),
        "posting_html",
        lists=first(path, list_reader),
    )
    lists = extracted.select(
        "posting_id", F.posexplode("lists").alias("list_pos", "list")
    )
    items = lists.withColumn("heading", tidy_text("list.heading")).select(
        "posting_id",
        "list_pos",
        "list.depth",
        "heading",
        F.posexplode("list.bullets").alias("item_pos", "text"),
    )
    return items.select(
        "posting_id",
        "list_pos",
        "item_pos",
        "depth",
        "heading",
        tidy_text("text").alias("bullet"),
    )


def _extract_lists(
    page: Page, description: int
) -> list[tuple[int, str | None, list[str]]]:
    """Return the depth, heading and item texts of each ``ul``."""
    lists, open_list_ends, heading = [], [], None
    for index in range(description, page.ends[description]):
        while open_list_ends and open_list_ends[-1] <= index:
            open_list_ends.pop()
        if page.tags[index] == "ul":
            items = page.select(_ITEM_PATH, index)
            lists.append(
                (
                    len(open_list_ends),
                    heading,
                    ["".join(_iter_item_text(page, item)) for item in items],
                )
            )
        if page.tags[index] in _LIST_TAGS:
            open_list_ends.append(page.ends[index])
        if not open_list_ends:
            heading = next(
                (node for node in page.text_nodes(index, index + 1) if node.strip()),
                heading,
            )
    return lists


def _iter_item_text(page: Page, item: int) -> Iterator[str]:
    """Yield the text nodes of a list item, skipping nested lists."""
    start = index = item
    while index < page.ends[item]:
        if page.tags[index] in _LIST_TAGS:
            yield from page.text_nodes(start, index)
            start = index = page.ends[index]
        index += 1
    yield from page.text_nodes(start, page.ends[item])
