"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelake.queries import (
    collection,
    content,
    duplicates,
    files,
    history,
    pages,
    stages,
    streams,
)

TOPICS = (stages, files, pages, duplicates, collection, history, content, streams)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in the topic modules that take ``(spark, data_dir)`` and return a DataFrame."""
    query_signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and member.__annotations__ == query_signature
    }
