"""Parquet tables that support safe overwrites and appends without a table format.

Spark cannot overwrite a path that it is reading, and an interrupted overwrite loses the existing
data. Each write therefore goes to a new numbered subfolder, and readers see only subfolders with
a ``_SUCCESS`` marker. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.concurrency import run_concurrently
from hirelake.operators.keyed import join_on
from hirelake.operators.ranges import build_range_predicate, prefilter_by_ranges
from hirelake.sources import files
from hirelake.sources.inputs import conform_to_schema, empty_table

_COMMIT_PATTERN = r"commit-([0-9]+)-(replace|append|fold)-?([^/]*)"


class Commit(NamedTuple):
    """A single table write. It supersedes earlier commits from ``first`` onward; an overwrite supersedes all."""

    number: int
    first: int
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, mode, first = re.search(f"{_COMMIT_PATTERN}$", path).groups()
        return cls(
            int(number),
            int({"replace": 0, "append": number, "fold": first}[mode]),
            path,
        )

    @property
    def version(self) -> int:
        """The number of the latest data-changing commit this one includes. Compaction (``fold``) does not count."""
        return self.number - (0 < self.first < self.number)


@dataclass(frozen=True)
class StateTable:
    """A versioned table at ``path`` that reads as empty until its first write.

    ``seed`` holds pre-existing rows. They are read in place rather than copied, and count as commit 0
    until the table is overwritten. A ``rows_per_file`` of 0 means no limit. Files are sorted by the
    ``sorted_by`` column to enable data skipping. When there are more than ``max_commits`` live commits,
    the most recent ones are compacted into one, applying ``merge`` if provided.
    """

    spark: SparkSession
    path: str
    schema: StructType
    seed: DataFrame | None = None
    rows_per_file: int = 0
    sorted_by: str | None = None
    max_commits: int = 16
    merge: Callable[[DataFrame], DataFrame] | None = None

    def live_commits(self) -> list[Commit]:
        """Return the completed commits in the current snapshot, oldest first. Other subfolders are safe to expire."""
        live = []
        for commit in reversed(self._started()):
            if (not live or commit.number < live[0].first) and files.exists(
                self.spark, f"{commit.path}/_SUCCESS"
            ):
                live.insert(0, commit)
        return live

    def is_new(self) -> bool:
        """Return whether the table has neither a seed nor a completed commit."""
        return self.seed is None and not self.live_commits()

    def next_commit_no(self) -> int:
        """Return the next commit number. Numbers of incomplete commits are not reused."""
        return max((commit.number for commit in self._started()), default=0) + 1

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_with_commit_no().drop("commit_no")

    def read_with_commit_no(self) -> DataFrame:
        """Read the current snapshot, with ``commit_no`` identifying the commit that wrote each row."""
        live = self.live_commits()
        if self.seed is None or live and live[0].first == 0:
            return self._read(live)
        return self._read(live).unionByName(
            conform_to_schema(self.seed, self.schema).withColumn("commit_no", F.lit(0))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._write(df, "replace")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, then compact the table if it exceeds ``max_commits``."""
        self._write(df, "append")
        if len(live := self.live_commits()) > self.max_commits:
            self._fold([commit for commit in live if commit.first])

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose ``keys`` are not already in the table, so reruns are idempotent."""
        self.append(self.missing(df, keys))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not in the table, pruning the scan on the first key."""
        if self.is_new():
            return df
        return join_on(
            df,
            prefilter_by_ranges(self.read(), df, keys[0]).select(*keys),
            keys,
            "left_anti",
        )

    def follow(
        self, bookmark: str, process_changes: Callable[[DataFrame, bool], None]
    ) -> None:
        """Call ``process_changes`` with any rows added since the last successful call for the ``bookmark`` folder.

        The callback's second argument is true for a full snapshot: on the first call and after an overwrite.
        Delivery is at-least-once.
        """
        markers = files.glob(self.spark, files.join_uri(bookmark, "version-*"))
        last_version = max(
            (int(marker.rpartition("-")[2]) for marker in markers), default=-1
        )
        live = self.live_commits()
        if (
            new_commits := [commit for commit in live if commit.version > last_version]
        ) or last_version < 0:
            is_snapshot = last_version < 0 or new_commits[0].first == 0
            process_changes(
                (
                    self.read()
                    if is_snapshot
                    else self._read(new_commits).drop("commit_no")
                ),
                is_snapshot,
            )
            files.make_folder(
                self.spark,
                files.join_uri(bookmark, f"version-{live[-1].version if live else 0}"),
            )

    def _started(self) -> list[Commit]:
        return sorted(
            map(
                Commit.at, files.glob(self.spark, files.join_uri(self.path, "commit-*"))
            )
        )

    def _read(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return empty_table(self.spark, self.schema).withColumn(
                "commit_no", F.lit(0)
            )
        commit_no = F.regexp_extract(
            "_metadata.file_path", f"{_COMMIT_PATTERN}/[^/]*$", 1
        ).cast("int")
        df = self.spark.read.schema(self.schema).parquet(
            *[commit.path for commit in commits]
        )
        return df.withColumn("commit_no", commit_no)

    def _fold(self, commits: list[Commit]) -> None:
        """Compact commits. To limit write amplification, skip old ones covering more writes than all later ones."""
        while (
            len(commits) > 2
            and commits[0].number - commits[0].first
            >= commits[-1].number - commits[0].number
        ):
            commits = commits[1:]
        df = (
            self._read(commits)
            if self.merge is None
            else self.merge(self._read(commits))
        )
        df = (
            df.repartitionByRange(self.sorted_by)
            if self.sorted_by
            else df.hint("rebalance")
        )
        self._write(df, f"fold-{commits[0].first:06d}")

    def _write(self, df: DataFrame, suffix: str) -> None:
        path = files.join_uri(self.path, f"commit-{self.next_commit_no():06d}-{suffix}")
        df = conform_to_schema(df, self.schema)
        writer = (
            df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        ).write
        writer.options(
            **files.WRITE_OPTIONS, maxRecordsPerFile=self.rows_per_file
        ).parquet(path, compression="zstd")


@dataclass(frozen=True)
class SortedCopy:
    """A projection of ``source`` sorted by one column, used as an index for efficient batch lookups."""

    source: StateTable
    copy: StateTable

    def near(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the source rows matching ``batch`` on the sort key, possibly with duplicates."""
        if self.source.is_new():
            return empty_table(self.source.spark, self.copy.schema)
        sort_key = self.copy.sorted_by
        bookmark = files.join_uri(self.copy.path, "bookmark")

        def sync_copy(df: DataFrame, is_snapshot: bool) -> None:
            # Salt with a row hash to spread skewed keys across partitions.
            df = conform_to_schema(df, self.copy.schema).repartitionByRange(
                sort_key, F.xxhash64(*self.copy.schema.names)
            )
            (self.copy.replace if is_snapshot else self.copy.append)(df)

        predicate, _ = run_concurrently(
            self.source.spark,
            lambda: build_range_predicate(batch, sort_key),
            lambda: self.source.follow(bookmark, sync_copy),
        )
        return self.copy.read().filter(predicate)
