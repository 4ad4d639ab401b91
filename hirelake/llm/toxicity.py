"""Compression-based toxicity classifier: a text matches the class whose zstandard dictionary compresses it better.

One dictionary is trained on non-toxic text and one on toxic text. Nearly every word in a toxic
document is non-toxic, so the toxic dictionary is trained only on discriminative words and
prefixes, and is appended to the non-toxic one. Non-toxic content then compresses equally well
with or without it, and the bytes saved in a window come from toxic terms alone. Every window of
a text is compressed, so a toxic passage counts regardless of its position.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import find_group_boundaries, iter_text_chunks
from hirelake.operators.skew import repartition_small_input
from hirelake.sources.scratch import intermediate_tables, materialize

_MATCH_BYTES = 6
_WINDOW_BYTES, _WINDOW_OVERLAP = 256, 16
_PASSAGE_WINDOWS = 32
_PROSE_BYTES, _WORDING_BYTES = 4 << 10, 32 << 10
_FOLDS = 4
_WINDOW_THRESHOLDS = range(5)
# A prefix is discriminative if its toxic/non-toxic frequency ratio and log-likelihood ratio exceed these thresholds.
_TELLING_RATIO, _TELLING_EVIDENCE = 20, 9
_PREFIX_LENGTHS = range(_MATCH_BYTES - 2, 25)
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Powers of 3 modulo 257 permute the byte values, so word sums rarely collide. Zero maps to zero.
_BYTE_PERMUTATION = bytes(pow(3, byte, 257) - 1 for byte in range(256))
# zstandard sizes its hash table by the dictionary. Padding keeps the two dictionaries from evicting each other.
_PADDING_BYTES = 64 << 10
# Separates toxic dictionary entries, and replaces that dictionary in the baseline so both have the same length.
_FILLER = b"\1"


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, a per-window threshold on bytes saved, and logistic regression weights."""

    ordinary: bytes
    toxic: bytes
    window_threshold: int
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no letters or digits."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _CompressionScorer(self.ordinary, self.toxic)
            for batch in batches:
                savings = [
                    scorer(_tokenize(text))
                    for chunk in iter_text_chunks(batch)
                    for text in chunk.to_pylist()
                ]
                scores = _sigmoid(
                    _extract_features(savings, self.window_threshold) @ self.weights
                )
                yield pa.array(
                    scores * [len(window_savings) > 0 for window_savings in savings],
                    pa.float64(),
                )

        return toxicity(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, computed solely from the full ``text``, and ``predicted`` (1 if the score is at least 0.5).

    Duplicate rows are preserved, and existing columns with these two names are overwritten.
    """
    scored_df = repartition_small_input(docs).withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


@intermediate_tables()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 10_000,
    sample_bytes: int = 4 << 20,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    For each class, a hash-based sample of distinct, untruncated texts is collected to the driver: at
    most ``sample_texts`` texts and ``sample_bytes`` bytes in total. Thresholds are calibrated on
    held-out texts and adjusted to the class priors of the full labelled set.

    Rows with a null id, text or label are ignored, and a text with conflicting labels is treated as
    toxic. If either class is missing, the model is constant: every text scores nearly 0, or nearly 1
    if all labels are toxic.
    """
    doc_labels_df = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts_df = docs.filter("text != ''").select(
        "doc_id", "text", F.xxhash64("text").alias("hash")
    )
    sizes_df = texts_df.select(
        "doc_id", "hash", F.octet_length("text").alias("bytes")
    ).distinct()
    labelled_df = materialize(
        sizes_df.join(doc_labels_df, "doc_id")
        .groupBy("hash", "bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_sizes = dict(labelled_df.groupBy("toxic").count().collect())

    label_by_hash = {}
    for label in class_sizes:
        remaining_bytes = sample_bytes
        for row in (
            labelled_df.filter(F.col("toxic") == label)
            .orderBy("hash")
            .take(sample_texts)
        ):
            if row["bytes"] <= remaining_bytes:
                label_by_hash[row["hash"]], remaining_bytes = (
                    label,
                    remaining_bytes - row["bytes"],
                )
    if len(set(label_by_hash.values())) < 2:
        return ToxicityModel(
            b"", b"", 0, (10.0 if set(class_sizes) == {1} else -10.0, 0.0, 0.0, 0.0)
        )

    hashes_df = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"hash": list(label_by_hash)}))
    )
    sample = sorted(
        texts_df.join(hashes_df, "hash", "left_semi")
        .select("hash", "text")
        .distinct()
        .collect()
    )
    is_toxic = np.array([label_by_hash[row["hash"]] == 1 for row in sample])
    return _fit(
        [_tokenize(row["text"]) for row in sample],
        is_toxic,
        class_sizes[1] / class_sizes[0],
    )


def _fit(
    texts: list[list[bytes]], is_toxic: np.ndarray, prior_odds: float
) -> ToxicityModel:
    folds = np.where(is_toxic, is_toxic.cumsum(), (~is_toxic).cumsum()) % _FOLDS
    vocabulary, word_counts = _count_word_occurrences(texts, is_toxic, folds)
    base_dictionary = _train_dictionary(
        [
            window
            for i in np.flatnonzero(~is_toxic)
            for window in _split_into_windows(texts[i])
        ],
        _PROSE_BYTES,
    )

    def train_dictionaries(held_out_fold: int | None) -> tuple[bytes, bytes]:
        non_toxic_counts, toxic_counts = word_counts[
            np.arange(_FOLDS) != held_out_fold
        ].sum(axis=0)
        lengths = _toxic_prefix_lengths(vocabulary, non_toxic_counts, toxic_counts)
        toxic_prefixes = {
            vocabulary[i][: _PREFIX_LENGTHS[0]] for i in np.flatnonzero(lengths)
        }
        # Non-toxic words that share a prefix with toxic ones must be in the non-toxic dictionary to avoid false positives.
        hard_negatives = [
            i
            for i in np.flatnonzero(lengths == 0)
            if vocabulary[i][: _PREFIX_LENGTHS[0]] in toxic_prefixes
        ]
        non_toxic_samples = [
            encoded
            for i in hard_negatives
            for encoded in [_encode_words([vocabulary[i]])] * non_toxic_counts[i]
        ]
        encoded_prefixes = {
            i: _encode_words([vocabulary[i]])[: lengths[i] + 2] + _FILLER
            for i in np.flatnonzero(lengths)
        }
        toxic_samples = [
            encoded
            for i, encoded in encoded_prefixes.items()
            for _ in range(toxic_counts[i])
        ]
        return base_dictionary + _train_dictionary(
            non_toxic_samples, _WORDING_BYTES
        ), _train_dictionary(toxic_samples, _WORDING_BYTES)

    fold_scorers = [
        _CompressionScorer(*train_dictionaries(fold)) for fold in range(_FOLDS)
    ]
    savings = [fold_scorers[fold](text) for text, fold in zip(texts, folds)]
    fits = {
        threshold: _fit_logistic_regression(
            _extract_features(savings, threshold), is_toxic
        )
        for threshold in _WINDOW_THRESHOLDS
    }
    threshold = min(fits, key=lambda candidate: fits[candidate][0])
    weights = fits[threshold][1]
    weights[0] += np.log(prior_odds * (~is_toxic).sum() / is_toxic.sum())
    return ToxicityModel(*train_dictionaries(None), threshold, tuple(weights.tolist()))


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().translate(_ASCII_NON_ALNUM_TO_SPACE).split()


def _encode_words(words: list[bytes]) -> bytes:
    """Encode each word for compression as the cumulative sum of its bytes, delimited by two zero bytes.

    The encoding is lossless, but words now match only on a common prefix rather than on any shared
    substring. The delimiters pad short words to the minimum match length.
    """
    data = np.frombuffer(
        b"\0\0".join([b"", *words, b""]).translate(_BYTE_PERMUTATION), np.uint8
    )
    sums = np.cumsum(data, dtype=np.uint8)
    delimiter_offsets = np.flatnonzero(data == 0)
    return (
        sums
        - np.repeat(
            sums[delimiter_offsets], np.diff(delimiter_offsets, append=len(data))
        )
    ).tobytes()


def _split_into_windows(words: list[bytes]) -> list[bytes]:
    encoded = _encode_words(words)
    starts = range(
        0,
        max(len(encoded) - _WINDOW_OVERLAP, bool(words)),
        _WINDOW_BYTES - _WINDOW_OVERLAP,
    )
    return [encoded[start : start + _WINDOW_BYTES] for start in starts]


class _CompressionScorer:
    """Compute the bytes saved in each window of a text by adding the toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        # With a target length set, the fast strategy leaves literals uncompressed, so only matches save bytes.
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=_MATCH_BYTES,
            hash_log=19,
            window_log=18,
        )
        base_dictionary = bytes(_PADDING_BYTES) + ordinary
        self._compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    base_dictionary + suffix + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=parameters,
            )
            for suffix in (_FILLER * len(toxic), toxic)
        ]

    def __call__(self, words: list[bytes]) -> np.ndarray:
        compress_baseline, compress_toxic = (
            compressor.compress for compressor in self._compressors
        )
        return np.array(
            [
                len(compress_baseline(window)) - len(compress_toxic(window))
                for window in _split_into_windows(words)
            ],
            int,
        )


def _count_word_occurrences(
    texts: list[list[bytes]], is_toxic: np.ndarray, folds: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return the sorted vocabulary and the word counts by fold and class.

    Occurrences are deduplicated by trigram within each class, so repeated passages do not inflate the counts.
    """
    vocabulary = sorted({word for words in texts for word in words})
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    word_ids = np.array(
        [word_to_id[word] for words in texts for word in words], np.int64
    )
    fold, label = (
        np.repeat(values, [len(words) for words in texts])
        for values in (folds, is_toxic.astype(int))
    )
    trigram_keys = (
        (np.roll(word_ids, 1) * len(vocabulary) + word_ids) * len(vocabulary)
        + np.roll(word_ids, -1)
    ) * 2 + label
    first_indices = np.unique(trigram_keys, return_index=True)[1]
    word_counts = np.zeros((_FOLDS, 2, len(vocabulary)), int)
    np.add.at(
        word_counts,
        (fold[first_indices], label[first_indices], word_ids[first_indices]),
        1,
    )
    return vocabulary, word_counts


def _toxic_prefix_lengths(
    vocabulary: list[bytes], ordinary: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return the length of each word's longest prefix that is significantly more frequent in toxic text, or 0."""
    # Append the two delimiter bytes to distinguish a whole word from a prefix of a longer one.
    padded_words = np.array(
        [word + b"  " for word in vocabulary], f"S{_PREFIX_LENGTHS[-1]}"
    )
    toxic_rate = (toxic.sum() + 1) / (toxic.sum() + ordinary.sum() + 2)
    lengths = np.zeros(len(vocabulary), int)
    for length in _PREFIX_LENGTHS if vocabulary else ():
        bounds = find_group_boundaries(padded_words.astype(f"S{length}"))
        n_non_toxic, n_toxic = np.add.reduceat([ordinary, toxic], bounds[:-1], axis=1)
        n_total = np.maximum(n_toxic + n_non_toxic, 1)
        log_likelihood_ratio = sum(
            n * np.log(np.maximum(n, 1) / n_total / p)
            for n, p in ((n_toxic, toxic_rate), (n_non_toxic, 1 - toxic_rate))
        )
        is_discriminative = (log_likelihood_ratio > _TELLING_EVIDENCE) & (
            n_toxic / toxic_rate > _TELLING_RATIO * n_non_toxic / (1 - toxic_rate)
        )
        lengths[np.repeat(is_discriminative, np.diff(bounds))] = length
    return lengths


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes`` bytes, or concatenate the distinct samples if they already fit."""
    concatenated = b"".join(dict.fromkeys(samples))
    if len(concatenated) <= max_bytes:
        return concatenated
    return zstandard.train_dictionary(
        max_bytes, samples, k=64, d=_MATCH_BYTES, f=20, steps=1, split_point=1.0
    ).as_bytes()


def _extract_features(savings: Sequence[np.ndarray], threshold: int) -> np.ndarray:
    """Return per-text features: an intercept and log1p of peak passage savings, passage length and extra passage count.

    Only savings above ``threshold`` count. Surrounding non-toxic text does not dilute a passage; it only
    raises the savings required, because more passages make a chance match more likely.
    """
    features = np.zeros((len(savings), 3))
    for row, window_savings in zip(features, savings):
        cumulative_savings = np.concatenate(
            [
                np.zeros(_PASSAGE_WINDOWS + 1),
                np.maximum(window_savings - threshold, 0).cumsum(),
            ]
        )
        max_savings = (
            cumulative_savings[_PASSAGE_WINDOWS:]
            - cumulative_savings[:-_PASSAGE_WINDOWS]
        ).max()
        passage_length = min(len(window_savings), _PASSAGE_WINDOWS)
        row[:] = (
            max_savings,
            passage_length,
            (len(window_savings) - passage_length) / _PASSAGE_WINDOWS,
        )
    return np.column_stack([np.ones(len(savings)), np.log1p(features)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularised logistic regression with Newton's method and return its log loss and weights.

    Length weights must be non-positive; otherwise a few long toxic examples could get all long texts flagged.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - targets) + l2_penalty * weights
        )
    if (violates_constraint := (weights > 0) & [False, False, True, True]).any():
        return _fit_logistic_regression(
            features * ~violates_constraint, targets, l2_penalty
        )
    return (
        float(np.logaddexp(0, np.where(targets, -1, 1) * (features @ weights)).sum()),
        weights,
    )
