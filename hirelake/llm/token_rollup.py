"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each delta carries the counts to add or subtract, so the cost of a batch depends only on its size, the
corpus is never rescanned, and batches may arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import fingerprint
from hirelake.llm.tokens import Tokenizer
from hirelake.operators.keyed import union_all
from hirelake.operators.skew import repartition_small_input
from hirelake.schemas import LONG, TEXT, schema
from hirelake.sources.scratch import intermediate_tables, materialize
from hirelake.sources.state import StateTable

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_bytes")
# Each row holds either a group's aggregated deltas or a batch's commit marker.
_LEDGER_SCHEMA = schema(
    batch_id=TEXT,
    checksum=LONG,
    **dict.fromkeys(GROUP_COLUMNS, TEXT),
    **dict.fromkeys(MEASURES, LONG),
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, :data:`GROUP_COLUMNS`, ``n_tokens`` and ``n_bytes`` per row. Null text counts as empty."""
    return repartition_small_input(
        docs.select("doc_id", "source", "lang", "text")
    ).select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer_version"),
        tokenizer.count("text").alias("n_tokens"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their :func:`count_tokens` output."""
    return _apply_sign(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _apply_sign(counts, -1)


def compute_revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose counts, source, language or tokenizer version changed."""
    return deleted(before).union(inserted(after))


class TokenRollup:
    """Token totals stored at ``path``. Supports only one writer at a time.

    A batch's aggregated deltas and commit marker are written together, so each batch is applied atomically.
    Commits are compacted once there are more than ``max_commits``; commit markers are retained indefinitely.
    """

    def __init__(self, spark: SparkSession, path: str, max_commits: int = 32) -> None:
        self._ledger = StateTable(spark, path, _LEDGER_SCHEMA)
        self._max_commits = max_commits

    @intermediate_tables()
    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply ``deltas`` idempotently. Return True if applied, or False if ``batch_id`` was already committed.

        Reusing a batch id with different net deltas raises ValueError. An empty batch still consumes its id.
        """
        sums = materialize(_aggregate_deltas(deltas))
        checksum = sums.agg(F.bit_xor(fingerprint(*sums.columns))).first()[0] or 0
        if (
            existing_marker := self._ledger.read()
            .filter(F.col("batch_id") == str(batch_id))
            .first()
        ):
            if existing_marker["checksum"] != checksum:
                raise ValueError(
                    f"batch {batch_id!r} was already committed with other changes"
                )
            return False
        commit_marker = {"batch_id": F.lit(str(batch_id)), "checksum": F.lit(checksum)}
        self._ledger.append(
            union_all(
                sums, sums.sparkSession.range(0, 1, 1, 1).withColumns(commit_marker)
            )
        )
        if len(self._ledger.live_commits()) > self._max_commits:
            commit_markers = self._ledger.read().dropna(subset="batch_id")
            self._ledger.replace(
                union_all(self.totals(), commit_markers).hint("rebalance")
            )
        return True

    def totals(self) -> DataFrame:
        """Return the :data:`MEASURES` aggregated by :data:`GROUP_COLUMNS`.

        A null source or language is a valid grouping key, and duplicate rows are all counted. Groups whose
        measures are all 0 are omitted. If deletes arrive first, a group is negative until its inserts arrive.
        """
        return _aggregate_deltas(self._ledger.read().filter(F.isnull("batch_id")))


def _apply_sign(counts: DataFrame, sign: int) -> DataFrame:
    values = (F.lit(1), F.col("n_tokens"), F.col("n_bytes"))
    signed = [
        (sign * F.coalesce(value, F.lit(0)).cast("long")).alias(name)
        for name, value in zip(MEASURES, values)
    ]
    return counts.select(*GROUP_COLUMNS, *signed)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*GROUP_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    return sums.filter(" or ".join(f"{name} != 0" for name in MEASURES))
