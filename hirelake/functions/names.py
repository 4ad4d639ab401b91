"""Column expressions for parsing links and file paths and formatting numbered file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name templates that crawlers use for a run's job card list and for a stored posting.
RUN_FILE_NAME = "postings_list%d.csv"
POSTING_FILE_NAME = "posting%d.pkl"


def job_address(link: Column | str) -> Column:
    """Strip a link's query string and fragment to drop tracking parameters; null if the result is empty."""
    has_base_url = ~F.substring(link, 1, 1).isin("", "?", "#")
    return F.when(
        has_base_url, F.substring_index(F.substring_index(link, "?", 1), "#", 1)
    )


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def sequence_from_name(path: Column | str) -> Column:
    """Extract the first integer in the base name; null if there is none or it overflows a bigint."""
    return F.regexp_extract(base_name(path), "[0-9]+", 0).try_cast("bigint")


def format_file_name(template: str, number: Column | str) -> Column:
    """Format a numbered file name from a printf-style ``template``."""
    return F.format_string(template, number)
