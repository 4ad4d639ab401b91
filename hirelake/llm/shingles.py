"""Executor-side helpers for word shingle hashing, MinHash signatures and exact Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hirelake.llm.batches import slice_by_size, mix_hash64, iter_text_chunks

NUM_MINHASHES = 128

_MULTIPLIERS = mix_hash64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | np.uint64(
    1
)
_CACHED_SHINGLES = 30_000
_MATRIX_COLUMNS = 4096


def shingle_hashes(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 64-bit shingle hashes, in text order, and the per-text shingle counts for each chunk of texts.

    A shingle is ``width`` consecutive lowercased words. A shorter text produces one shingle, and a text
    without words produces none.
    """
    for chunk in iter_text_chunks(texts):
        word_lists = pc.ascii_split_whitespace(chunk)
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = (
            pc.utf8_lower(encoded.dictionary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        codes = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[codes[is_word]]
        text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]

        word_counts = np.bincount(text_indices, minlength=len(chunk))
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        # Zero-pad between texts so that a text shorter than the shingle width still forms one shingle.
        padded = np.zeros(len(hashes) + (len(chunk) + 1) * width, np.uint64)
        padded[np.arange(len(hashes)) + text_indices * width] = hashes
        window_hashes = padded[:-width].copy()
        for offset in range(1, width):
            window_hashes *= _MULTIPLIERS[0]
            window_hashes += padded[offset : offset - width]
        skipped_windows = np.cumsum(word_counts + width - counts) - (
            word_counts + width - counts
        )
        yield mix_hash64(
            window_hashes[np.arange(counts.sum()) + np.repeat(skipped_windows, counts)]
        ), counts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated shingle hashes of each text."""
    for hashes, counts in shingle_hashes(texts, width):
        for text_hashes in np.split(hashes, counts.cumsum()[:-1]):
            text_hashes.sort()
            yield text_hashes[
                np.r_[True, text_hashes[1:] != text_hashes[:-1]][: len(text_hashes)]
            ]


def compute_minhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of :data:`NUM_MINHASHES` values for each text that has shingles.

    Two texts share each value with a probability equal to their Jaccard similarity.
    """
    counts = counts[counts > 0]
    starts = counts.cumsum() - counts
    signatures = np.empty((NUM_MINHASHES, len(counts)), np.uint64)
    for block in slice_by_size(counts, _CACHED_SHINGLES):
        offsets = starts[block] - starts[block.start]
        block_hashes = hashes[starts[block.start] :][: counts[block].sum()]
        permuted = np.empty_like(block_hashes)
        for row, multiplier in zip(signatures, _MULTIPLIERS):
            np.minimum.reduceat(
                np.multiply(block_hashes, multiplier, out=permuted),
                offsets,
                out=row[block],
            )
    return mix_hash64(signatures.T)


def pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity matrix of non-empty sets, with the diagonal set to 0."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, codes, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[codes] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[codes[is_shared]]
    intersection_sizes = np.zeros((len(sets), len(sets)))
    n_shared = np.count_nonzero(doc_freq > 1)
    for start in range(0, n_shared, _MATRIX_COLUMNS):
        in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_shared - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
