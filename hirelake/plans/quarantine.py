"""Quarantine invalid rows with their error, so that one malformed page does not fail a stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.listings import without_errors
from hirelake.sources.scratch import materialize
from hirelake.sources.state import StateTable


class RejectedRowError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def split_rejected(df: DataFrame, strict: bool) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows based on the ``error`` column.

    With ``strict``, a rejected row raises :class:`RejectedRowError` before the job modifies any table.
    """
    rejected = df.filter(F.isnotnull("error"))
    if strict and (sample_row := rejected.first()) is not None:
        values = [
            f"{name}={value!r:.80}"
            for name, value in sample_row.asDict().items()
            if value is not None
        ]
        raise RejectedRowError(f"rejected row: {', '.join(values)}")
    return without_errors(df), rejected


def quarantine_rejected(
    df: DataFrame, quarantine: StateTable, strict: bool
) -> DataFrame:
    """Materialize ``df``, append rejected rows not already in ``quarantine``, and return the valid rows."""
    valid, rejected = split_rejected(materialize(df), strict)
    quarantine.append_missing(rejected, quarantine.schema.names)
    return valid
