"""Find candidate pairs of texts that become equal after deleting up to two characters from each.

A text of length n has about n * n / 2 deletion variants, nearly all unique to that text. Their hashes
are therefore packed into arrays for the shuffle, and expanded to rows only if shared with another text.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import settings
from hirelake.operators.skew import skew_join, disable_broadcast
from hirelake.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUFFERED_HASHES = 1 << 21


def find_deletion_candidates(texts: DataFrame) -> DataFrame:
    """Return id pairs ``(a, b)`` of ``(id, block, text)`` rows sharing a block and a variant; may have duplicates."""
    variant_count = texts.agg(F.sum(F.pow(F.length("text") + 2, 2) / 2)).first()[0]
    if variant_count is None:
        return texts.select("id", "id").toDF("a", "b").limit(0)
    # Hashes are evenly distributed across shards, so the shard count bounds per-task memory.
    num_shards = int(variant_count // _MAX_BUFFERED_HASHES) + 1
    num_partitions = min(num_shards, settings.shuffle_partitions(texts.sparkSession))
    packed = (
        texts.select("id", "block", "text")
        .repartition(num_partitions, "id")
        .mapInArrow(
            lambda batches: _pack_variants(batches, num_shards),
            "shard long, forms array<long>, ids array<long>",
        )
    )
    shared = packed.groupBy("shard").applyInArrow(
        _find_shared_variants, "form long, id long"
    )
    shared = disable_broadcast(materialize(shared))
    return (
        skew_join(shared.toDF("form", "a"), shared.toDF("form", "b"), ["form"])
        .filter("a < b")
        .drop("form")
    )


def _hash_deletion_variants(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of ``text`` with up to two characters deleted, without building the variants.

    A hash is a weighted sum of the code points, with a random weight per position. Deleting two
    characters shifts the substrings after them left by one and two positions, so every hash can be derived
    from three prefix sums. Deleting either of the two trailing padding zeros is a no-op.
    """
    codes = np.array([ord(character) + 1 for character in text] + [0, 0])
    positions = np.arange(len(codes))
    weights = np.random.PCG64(0).random_raw(len(codes) + 2).view(np.int64)
    unshifted, shifted_once, shifted_twice = (
        np.append(0, np.cumsum(codes * weights[positions + 2 - n])) for n in range(3)
    )
    first_term = unshifted[:-1] - shifted_once[1:]
    second_term = shifted_once[:-1] + (shifted_twice[-1] - shifted_twice[1:])
    for first_positions in np.array_split(
        positions, len(codes) ** 2 // _MAX_BUFFERED_HASHES + 1
    ):
        hashes = np.sort(
            (first_term[first_positions, None] + second_term)[
                first_positions[:, None] < positions
            ]
        )
        yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _pack_variants(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    def group_by_shard(variants: np.ndarray, ids: np.ndarray) -> list[pa.RecordBatch]:
        table = pa.table(
            {"shard": (variants >> 16) % num_shards, "forms": variants, "ids": ids}
        )
        grouped = table.group_by("shard", use_threads=False).aggregate(
            [("forms", "list"), ("ids", "list")]
        )
        return grouped.rename_columns(table.column_names).to_batches()

    variants, ids, num_buffered = [], [], 0
    for batch in batches:
        for text_id, block, text in zip(*batch.to_pydict().values()):
            for hashes in _hash_deletion_variants(text):
                variants.append(hashes ^ block)
                ids.append(np.full(len(hashes), text_id))
                num_buffered += len(hashes)
                if num_buffered >= _MAX_BUFFERED_HASHES:
                    yield from group_by_shard(
                        np.concatenate(variants), np.concatenate(ids)
                    )
                    variants, ids, num_buffered = [], [], 0
    if num_buffered:
        yield from group_by_shard(np.concatenate(variants), np.concatenate(ids))


def _find_shared_variants(shard: pa.Table) -> pa.Table:
    variants, ids = (
        shard[name].combine_chunks().flatten().to_numpy() for name in ("forms", "ids")
    )
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    shared_indices = order[
        np.append(is_duplicate, False) | np.append(False, is_duplicate)
    ]
    return pa.table({"form": variants[shared_indices], "id": ids[shared_indices]})
