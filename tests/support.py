"""Helpers for building input tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake import settings
from hirelake.schemas import INPUT_TABLES
from hirelake.sources.state import StateTable

# Force small test tables through the code paths for large, skewed data: salting, slicing and many tasks.
LARGE_SCALE_CONF = {
    settings.HOT_KEY_ROWS: "3",
    settings.BROADCAST_BYTES: "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
TABLE_SETS = ["sample", "awkward", "awkward_as_if_large", "empty"]


@contextmanager
def table_set(request):
    """Yield the data directory for the TABLE_SETS entry in ``request.param``, with its Spark config applied."""
    if request.param == "sample":
        data_dir = str(request.getfixturevalue("sample_data") / "sf0.01")
    else:
        data_dir = request.getfixturevalue(
            "empty_dir" if request.param == "empty" else "awkward_dir"
        )
    with session_settings(
        request.getfixturevalue("spark"),
        LARGE_SCALE_CONF if "large" in request.param else {},
    ):
        yield data_dir


def write_tables(folder, **tables):
    """Write each input table from a list of dicts as three Parquet files. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        path = Path(folder, f"{name}.parquet")
        path.mkdir(parents=True)
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)),
                path / f"part{part}.parquet",
            )
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and floating-point error. Either input may be a DataFrame."""

    def sort_rows(rows):
        rows = rows if isinstance(rows, list) else collect_rows(rows)
        return sorted(
            rows,
            key=lambda row: [
                repr(row[name]) for name in sorted(row) if type(row[name]) is not float
            ],
        )

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, want in zip(actual, expected):
        assert got.keys() == want.keys() and all(
            is_close(got[name], want[name]) for name in got
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def session_settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, given a DDL schema or input table name. Missing values are null."""
    schema = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df, *columns):
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(state_table):
    """Simulate a crash just before a write to ``state_table`` commits, leaving uncommitted files behind."""
    original_write = StateTable._write

    def write_then_crash(self, df, suffix):
        original_write(self, df, suffix)
        if self.path == state_table.path:
            Path(
                self.live_commits()[-1].path.removeprefix("file:"), "_SUCCESS"
            ).unlink()
            raise SimulatedCrash("stopped on purpose")

    with patch.object(StateTable, "_write", write_then_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
