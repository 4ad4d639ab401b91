"""Read and write the crawler CSV format: a header, an unnamed position column, listing columns, doubled quotes.

Spark's CSV defaults would silently corrupt this data by treating backslashes as escapes, trimming
values and splitting records on quoted newlines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.names import base_name, sequence_from_name
from hirelake.operators.ordered import with_window_columns, row_no
from hirelake.operators.skew import repartition_small_input
from hirelake.schemas import INT, LISTING_COLUMNS, LISTING_CSV, LISTING_FIELDS, schema
from hirelake.sources import files
from hirelake.sources.named_files import write_named_files

HEADER = ",".join(["", *LISTING_COLUMNS])
# Multiline CSV files are not splittable across tasks, so keep them small.
RECORDS_PER_FILE = 100_000
# This module writes each run as a folder of ordered part files, named like the crawler's single CSV file.
_PART_NAME_PATTERN = r"(?<=\.csv)/part-[0-9]{6,}-[0-9]{6,}\.csv\z"

_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}

# Possessive quantifiers avoid Java regex recursion on long fields. An unclosed quote consumes the remaining input.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n)?+"


def write_listings_csv(listings: DataFrame, path: str) -> None:
    """Write ``pos`` and the listing columns as a new folder of CSV files."""
    writer = listings.select(F.col("pos").alias(""), *LISTING_COLUMNS).write.options(
        **_CSV_WRITE_OPTIONS, **files.WRITE_OPTIONS
    )
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path, header=True)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder in the standard layout. A header mismatch or malformed record fails the job."""
    reader = spark.read.schema(schema(schema(**{"": INT}), LISTING_FIELDS)).options(
        **_CSV_READ_OPTIONS
    )
    return reader.csv(path, header=True, enforceSchema=False).toDF(*LISTING_CSV.names)


def with_record_order(records: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``record_no`` to the output of :func:`read_listings_csv` for sorting in write order.

    Files are never split, so a single task reads each file's records in order.
    """
    position = F.monotonically_increasing_id().bitwiseAND((1 << 31) - 1).cast("int")
    return records.withColumns(
        {"file_path": base_name(F.input_file_name()), "record_no": position}
    )


def parse_run_files(run_files: DataFrame) -> DataFrame:
    """Parse ``(file_path, content)`` rows into one row per CSV record, setting ``error`` on invalid records.

    Crawler files have varying columns and may be truncated, so columns are resolved from each file's
    header and records are validated individually, which Spark's CSV reader cannot do. The error codes
    are ``no_run_number`` (no run number in the base name) and ``bad_record`` (wrong field count,
    unclosed quote, or non-integer position).
    """
    split_files = repartition_small_input(run_files).select(
        "file_path",
        sequence_from_name(F.regexp_replace("file_path", _PART_NAME_PATTERN, "")).alias(
            "run_id"
        ),
        F.array_remove(
            F.regexp_extract_all("content", F.lit(_RECORD_PATTERN)), ""
        ).alias("records"),
    )
    split_files = split_files.withColumn(
        "header", F.transform(_split_fields(F.get("records", 0)), _parse_field)
    )
    body = F.posexplode(F.slice("records", 2, F.size("records"))).alias(
        "record_no", "record"
    )
    records = (
        split_files.select("file_path", "run_id", "header", body)
        .withColumn("fields", _split_fields(F.col("record")))
        .withColumn("values", F.transform("fields", _parse_field))
        .withColumn(
            "pos",
            F.regexp_extract(F.get("values", 0), r"\A[+-]?[0-9]+\z", 0).try_cast("int"),
        )
    )
    # Splitting drops a field with an unclosed quote, so the rejoined fields no longer match the record.
    is_complete = (F.size("fields") == F.size("header")) & (
        F.array_join("fields", ",") == F.col("record")
    )
    error = F.when(F.isnull("run_id"), "no_run_number").when(
        ~is_complete | F.isnull("pos"), "bad_record"
    )
    values = {"pos": F.col("pos")}
    values |= {
        name: F.get("values", F.array_position("header", name).cast("int") - 1)
        for name in LISTING_COLUMNS
    }
    return records.withColumn("error", error).select(
        "file_path",
        "record_no",
        "run_id",
        *[
            F.when(F.isnull("error"), value).alias(name)
            for name, value in values.items()
        ],
        "error",
    )


def write_run_files(
    cards: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write cards as CSV per ``file_name``, with zero-based positions in ``(page_no, pos)`` order.

    Each ``file_name`` is always a folder of part files, each with a header, whose names sort in record
    order. Parts of a large run are written by different tasks. ``delivery`` distinguishes pages of the
    same run that were saved at different times. A row with a null ``pos`` represents an empty run.
    """
    numbered = with_window_columns(
        cards, ["file_name"], ["page_no", "pos"], {"place": row_no()}
    )
    position = F.col("place") - 1
    header = F.when(position % records_per_file == 0, F.lit(HEADER))
    line = F.when(
        F.isnotnull("pos"),
        F.to_csv(F.struct(position, *LISTING_COLUMNS), _CSV_WRITE_OPTIONS),
    )
    part_path = F.format_string(
        "%s/part-%06d-%06d.csv",
        "file_name",
        "delivery",
        F.floor(position / records_per_file),
    )
    lines = numbered.select(
        part_path, "place", F.concat_ws("\n", header, line, F.lit(""))
    )
    write_named_files(lines.toDF("file_name", "place", "content"), folder, ["place"])


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )


def _parse_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_PATTERN})"', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
