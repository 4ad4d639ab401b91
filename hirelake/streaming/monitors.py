"""Streaming monitors that maintain one current row per URL, link or hour.

Crawler logs can arrive arbitrarily late, so no watermark is applied. Previously seen attempt IDs
are kept on disk in Spark's state store, so the cost of a micro-batch depends only on its size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from hirelake.operators.captures import filter_usable_captures
from hirelake.operators.keyed import first_per_key
from hirelake.plans.workspace import Workspace
from hirelake.reports.attempts import (
    RetryPolicy,
    hourly_health,
    global_max,
    attempt_stats_per_link,
    with_retry_status,
)
from hirelake.schemas import LONG, TEXT, TIME, schema
from hirelake.sources.state import StateTable
from hirelake.streaming.runtime import start

_CAPTURES = schema(url=TEXT, first_captured_at=TIME, captured_at=TIME, html=TEXT)
_LINK_STATS = schema(link=TEXT, attempts=LONG, failures=LONG, last_started_at=TIME)
_HEALTH = schema(
    hour_start=TIME,
    attempts=LONG,
    successes=LONG,
    failures=LONG,
    unknowns=LONG,
    failure_rate=DoubleType(),
    mean_ms=DoubleType(),
)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches append only changed rows, and reads merge the versions of each key."""

    changes: StateTable

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        return self.changes.merge(self.changes.read_with_commit_no()).select(
            self.changes.schema.names
        )

    def upsert(self, rows: DataFrame) -> None:
        """Append changed rows without looking up existing ones."""
        self.changes.append(rows)


def latest_captures(workspace: Workspace) -> UpsertTable:
    """Return the table of each URL's latest usable capture and first capture time."""
    return UpsertTable(
        workspace.table(
            "monitors/latest_captures",
            _CAPTURES,
            sorted_by="url",
            merge=_merge_captures,
        )
    )


def upsert_captures(table: UpsertTable, captures: DataFrame) -> None:
    """Upsert the batch's latest usable capture per URL. Stale captures are discarded on read or compaction."""
    table.upsert(
        _merge_captures(
            filter_usable_captures(captures).withColumn(
                "first_captured_at", F.col("captured_at")
            )
        )
    )


def track_latest_captures(
    workspace: Workspace, captures: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep :func:`latest_captures` up to date. Page HTML is not held in the state store."""
    table = latest_captures(workspace)
    return start(
        captures,
        workspace,
        "latest_captures",
        lambda batch, _: upsert_captures(table, batch),
        interval,
    )


def retry_states(
    workspace: Workspace, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each link's attempt statistics and retry status as of the latest attempt.

    The status is time-dependent, so it is computed on read rather than stored.
    """
    table = _link_stats_table(workspace)
    return with_retry_status(
        table.read(), global_max(table.changes.read(), "last_started_at"), policy
    )


def track_retries(
    workspace: Workspace, attempts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep :func:`retry_states` up to date."""
    table = _link_stats_table(workspace)
    return start(
        attempt_stats_per_link(attempts),
        workspace,
        "retries",
        lambda rows, _: table.upsert(rows),
        interval,
    )


def fetch_health(workspace: Workspace) -> UpsertTable:
    """Return the table of hourly crawler throughput and failure rates."""
    return UpsertTable(
        workspace.table(
            "monitors/fetch_health", _HEALTH, merge=_keep_latest_by("hour_start")
        )
    )


def track_fetch_health(
    workspace: Workspace, attempts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep :func:`fetch_health` up to date. Late-arriving attempts count toward the hour in which they started."""
    table = fetch_health(workspace)
    return start(
        hourly_health(attempts),
        workspace,
        "fetch_health",
        lambda rows, _: table.upsert(rows),
        interval,
    )


def _link_stats_table(workspace: Workspace) -> UpsertTable:
    return UpsertTable(
        workspace.table(
            "monitors/link_tallies", _LINK_STATS, merge=_keep_latest_by("link")
        )
    )


def _keep_latest_by(key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: first_per_key(
        rows.withColumn("age", -F.col("commit_no")), [key], ["age"]
    )


def _merge_captures(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("url").agg(
        F.min("first_captured_at").alias("first_captured_at"),
        F.max(F.struct("captured_at", "html")).alias("latest"),
    )
    return merged.select("url", "first_captured_at", "latest.*")
