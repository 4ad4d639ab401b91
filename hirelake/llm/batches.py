"""NumPy and Arrow helpers for executor-side code that keep memory usage independent of batch size."""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2 << 20


def find_group_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the end offset of the last run."""
    return (
        np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        if len(keys)
        else np.zeros(1, np.int64)
    )


def slice_by_size(
    sizes: np.ndarray, target_size: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Split items into consecutive slices that each exceed ``target_size`` by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(start, stop)
        for start, stop in pairwise(
            find_group_boundaries(offsets // target_size).tolist()
        )
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield ``texts`` in order, in chunks of a few megabytes. Nulls become empty strings and no text is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for chunk in slice_by_size(sizes):
        yield texts[chunk].fill_null("").cast(pa.string())
        release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key`` so that no key spans two output tables."""
    pending = None
    for batch in batches:
        table = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        if table.num_rows:
            last_group_start = find_group_boundaries(table[key].to_numpy())[-2]
            pending = table.slice(last_group_start)
            if last_group_start:
                yield table.slice(0, last_group_start)
    if pending is not None:
        yield pending
    release_memory()


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
