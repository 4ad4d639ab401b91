"""Extract typed columns from a column of HTML pages.

Declare what to extract with the readers below, whose nesting mirrors the output schema::

    first("nav", all_matches("a", record(label=text(), link=attribute("href"))))

All readers in one :func:`extract` call share a single parse of each page. They only extract raw
values; cleaning, validation and reshaping are left to Spark expressions.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from hirelake import settings
from hirelake.operators import markup
from hirelake.operators.markup import Page, parse_element_path
from hirelake.operators.skew import repartition_small_input
from hirelake.schemas import INT, TEXT, schema

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As Python objects, parsed pages and extracted values use several times the memory of the raw HTML.
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Reader:
    """Reads a value of ``data_type`` from one element of a page."""

    data_type: DataType
    read: Callable[[Page, int], Any]


def text(separator: str = "") -> Reader:
    """Read the element's text nodes, joined by ``separator``, without stripping whitespace."""
    return Reader(
        TEXT,
        lambda page, element: separator.join(
            page.text_nodes(element, page.ends[element])
        ),
    )


def attribute(name: str) -> Reader:
    """Read an attribute of the element, or null if it is missing."""
    return Reader(TEXT, lambda page, element: page.attribute(element, name))


def tag_name() -> Reader:
    """Read the element's tag name. This is the cheapest way to check that an element exists."""
    return Reader(TEXT, lambda page, element: page.tags[element])


def tag_span() -> Reader:
    """Read the indexes of the element's start and end tags within the page."""
    return Reader(
        schema(start=INT, stop=INT), lambda page, element: (element, page.ends[element])
    )


def text_after_tags() -> Reader:
    """Read the text between each tag in the element and the next, beginning with its own start tag."""

    def read(page: Page, element: int) -> list[str]:
        return [
            "".join(page.text_nodes(index, index + 1))
            for index in range(element, page.ends[element])
        ]

    return Reader(ArrayType(TEXT), read)


def record(**fields: Reader) -> Reader:
    """Read several values from the same element into a struct."""
    read_fns = [field.read for field in fields.values()]
    data_type = schema(**{name: field.data_type for name, field in fields.items()})
    return Reader(
        data_type,
        lambda page, element: tuple([read(page, element) for read in read_fns]),
    )


def first(paths: str | Sequence[str], reader: Reader) -> Reader:
    """Apply ``reader`` to the first matching element, trying ``paths`` in order. Null if none match."""
    find = _make_finder(paths)

    def read(page: Page, scope: int) -> Any:
        _, element = find(page, scope)
        return None if element is None else reader.read(page, element)

    return Reader(reader.data_type, read)


def first_with_path_no(paths: str | Sequence[str], reader: Reader) -> Reader:
    """Like :func:`first`, but read a struct of the matching path's 1-based ``path_no`` and the ``value``."""
    find = _make_finder(paths)

    def read(page: Page, scope: int) -> tuple | None:
        path_no, element = find(page, scope)
        return None if element is None else (path_no, reader.read(page, element))

    return Reader(schema(path_no=INT, value=reader.data_type), read)


def _make_finder(
    paths: str | Sequence[str],
) -> Callable[[Page, int], tuple[int | None, int | None]]:
    parsed_paths = [
        parse_element_path(path)
        for path in ([paths] if isinstance(paths, str) else paths)
    ]

    def find(page: Page, scope: int) -> tuple[int | None, int | None]:
        for path_no, steps in enumerate(parsed_paths, 1):
            for element in page.select(steps, scope):
                return path_no, element
        return None, None

    return find


def all_matches(path: str, reader: Reader) -> Reader:
    """Apply ``reader`` to every element matching ``path``, producing an array in document order."""
    steps = parse_element_path(path)
    return Reader(
        ArrayType(reader.data_type),
        lambda page, scope: [
            reader.read(page, element) for element in page.select(steps, scope)
        ],
    )


def extract(
    pages: DataFrame, html_column: str, *, keep_html: bool = False, **readers: Reader
) -> DataFrame:
    """Replace ``html_column`` with one column per reader. Null HTML produces null values.

    Spark cannot prune columns through a Python UDF, so select the required columns first. Each task parses
    whole pages in chunks of about 1 MiB, so its memory use is independent of partition size.
    """
    settings.limit_python_batches(pages.sparkSession)
    passthrough_df = pages if keep_html else pages.drop(html_column)
    passthrough_columns = passthrough_df.columns
    record_reader = record(**readers)
    arrow_type = to_arrow_type(record_reader.data_type)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, html_column):
            # Dictionary-encode the HTML so duplicate pages within a chunk are parsed only once.
            encoded = chunk[html_column].dictionary_encode("encode")
            records = [
                record_reader.read(Page(source or ""), 0)
                for source in encoded.dictionary.to_pylist()
            ]
            columns = (
                chunk.select(passthrough_columns).columns
                + pa.array(records, arrow_type).take(encoded.indices).flatten()
            )
            yield pa.record_batch(columns, names=[*passthrough_columns, *readers])

    return repartition_small_input(pages).mapInArrow(
        extract_batches, schema(passthrough_df.schema, record_reader.data_type)
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], html_column: str
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in order, in chunks whose HTML exceeds ``_CHUNK_BYTES`` by at most one page."""
    for batch in batches:
        start = chunk_bytes = 0
        for stop, page_bytes in enumerate(
            pc.binary_length(batch[html_column]).to_pylist(), 1
        ):
            chunk_bytes += page_bytes or 0
            if chunk_bytes >= _CHUNK_BYTES or stop == batch.num_rows:
                yield batch[start:stop]
                start, chunk_bytes = stop, 0
