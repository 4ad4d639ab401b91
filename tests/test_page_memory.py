"""Test that HTML parsing keeps Python memory usage low regardless of pages per task. The pages are synthetic."""

import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hirelake.operators.extraction import extract, first, text
from hirelake.queries.catalog import find_queries
from tests.support import SimulatedCrash, session_settings, table, values

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_QUERIES = [
    "first_run_from_empty",
    "ingest_listings",
    "bullets_with_headings",
    "pending_from_pages",
    "extract_listing_cards",
    "stream_all_stages",
    "audit_published_tables",
    "stream_parse_postings",
    "stream_ingest_pages",
    "relearn_description_path",
    "layout_drift",
    "append_listing_runs",
    "run_all_stages",
    "run_all_stages",
]


def first_python_step(spark, data_dir, query_name):
    """Return the input schema, function and configured batch size of a query's first mapInArrow call."""
    calls = []

    def record_and_stop(df, function, schema):
        calls.append((df.schema, function, df.sparkSession.conf.get(BATCH_BYTES, None)))
        raise SimulatedCrash("stopped on purpose")

    spark.conf.unset(BATCH_BYTES)
    with patch.object(
        type(spark.range(0)), "mapInArrow", record_and_stop
    ), pytest.raises(Exception, match="purpose"):
        find_queries()[query_name](spark, data_dir)
    return calls[0]


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_query_parses_pages_with_bounded_memory(spark, awkward_dir, name):
    schema, parse_pages, batch_bytes = first_python_step(spark, awkward_dir, name)
    html_column = next(column for column in schema.names if column.endswith("html"))
    pages = [{html_column: f"<p>{n}{' word' * 10_000}</p>"} for n in range(600)]
    batch = pa.RecordBatch.from_pylist(pages, to_arrow_schema(schema))
    tracemalloc.start()
    try:
        row_count = sum(
            output_batch.num_rows for output_batch in parse_pages(iter([batch]))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_count == len(pages) and peak_bytes < batch.nbytes / 4
    assert int(batch_bytes) <= 4 << 20


def test_extracts_pages_of_any_size_without_truncation(spark):
    sizes = [3, None, 3_000_000, 3, 600_000, 600_000, 600_000, 0, None]
    pages = [
        (n, None if size is None else f"<p>{'ä' * size}</p>")
        for n, size in enumerate(sizes)
    ]
    extracted_df = extract(
        table(spark, "n int, html string", pages).coalesce(1),
        "html",
        body=first("p", text()),
    )
    assert values(extracted_df, "n", F.length("body")) == list(enumerate(sizes))


def test_extract_preserves_session_batch_size(spark):
    with session_settings(spark, {BATCH_BYTES: "12345678"}):
        extract(table(spark, "html string", []), "html", body=text())
        assert spark.conf.get(BATCH_BYTES) == "12345678"
