"""Bloom filter cascade for exact membership tests over a known universe of keys (Larisch et al., 2017).

The first level encodes the listed keys. The second encodes the first level's false positives in the
universe, the third the listed keys that pass the second, and so on until a level has no false
positives. The first level to reject a key determines its membership. Lookups need no join, and
the size grows with the list but only logarithmically with the universe.

Levels are broadcast to every executor, so their size is capped. If the next level would exceed the cap,
its keys are kept in a table instead, and a join with that table corrects the results of earlier levels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import settings
from hirelake.llm.batches import mix_hash64
from hirelake.operators.skew import skew_join, disable_broadcast
from hirelake.sources.scratch import RollingTable, intermediate_tables, materialize

_MAX_LEVELS = 200


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, stored as a broadcast array of 64-bit words."""

    number: int
    probes: int
    words: Broadcast

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys, given as hash pairs, whose bits are all set."""
        word_index, bit_mask = _bit_positions(
            hashes, self.number, self.probes, len(self.words.value)
        )
        return (self.words.value[word_index] & bit_mask != 0).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels for one list and universe, with an optional table of each ``key`` they misclassify."""

    levels: tuple[BloomLevel, ...]
    mistakes: DataFrame | None = None

    def members(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is listed. Keys outside the universe may be false positives."""
        packed = df.select(F.struct("*").alias("row"))
        return (
            self.flag(packed, F.array(F.col("row")[key]), "listed")
            .filter(F.col("listed")[0])
            .select("row.*")
        )

    def flag(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, an array with a membership flag for each of ``keys``. Only hashes leave the JVM."""
        if self.mistakes is None:
            return self._ask_levels(df, keys, output_col)
        packed = df.select(F.struct("*").alias("row"), keys.alias("keys"))
        lookup_keys = materialize(packed.select("keys").distinct()).withColumn(
            "key", F.explode("keys")
        )
        misclassified = skew_join(
            lookup_keys, disable_broadcast(self.mistakes), ["key"], "left_semi"
        )
        corrections = misclassified.groupBy("keys").agg(
            F.collect_set("key").alias("mistaken")
        )
        packed = skew_join(packed, disable_broadcast(corrections), ["keys"], "left")

        def apply_correction(key: Column, is_member: Column) -> Column:
            return is_member != F.array_contains("mistaken", key).eqNullSafe(True)

        row = F.col("row").withField(
            output_col, F.zip_with("keys", "answers", apply_correction)
        )
        return (
            self._ask_levels(packed, F.col("keys"), "answers")
            .select(row.alias("row"))
            .select("row.*")
        )

    def _ask_levels(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        levels = self.levels

        @F.arrow_udf("array<boolean>")
        def is_listed(hash_lists: pa.Array) -> pa.Array:
            hashes = _hash_pairs_to_numpy(hash_lists.flatten())
            is_member = np.zeros(len(hashes), bool)
            candidates = np.arange(len(hashes))
            for level in levels:
                candidates = candidates[level.admits(hashes[candidates])]
                is_member[candidates] ^= True
            offsets = hash_lists.offsets.to_numpy()
            return pa.ListArray.from_arrays(offsets - offsets[0], is_member)

        # Spark cannot plan a Python UDF over a lambda expression; the single-row explode keeps them separate.
        hashed = df.withColumn(
            output_col, F.explode(F.array(F.transform(keys, _hash_pair)))
        )
        return hashed.withColumn(output_col, is_listed(output_col))


def build_cascade(
    listed: DataFrame, universe: DataFrame, error_rate: float = 1 / 32
) -> BloomCascade:
    """Build a cascade from two DataFrames with one string column each. Nulls are ignored; duplicates are allowed.

    ``error_rate`` is the false positive rate per level. The first level is tightened further so that it
    has no more false positives than there are listed keys; only those are ever shuffled. The levels
    never exceed ``spark.hirelake.broadcastBytes``, which by default is enough for about 20 million keys.
    Longer lists fall back to a join and give the same results.
    """
    levels = []
    remaining_bytes = settings.broadcast_bytes(listed.sparkSession)
    corrections = RollingTable()
    with intermediate_tables():
        level_keys = materialize(listed.toDF("key").dropna().distinct())
        lookup_keys = universe.toDF("key").dropna()
        while num_keys := level_keys.count():
            fp_rate = (
                error_rate
                if levels
                else min(error_rate, num_keys / max(lookup_keys.count(), 1))
            )
            num_words = math.ceil(-num_keys * math.log(fp_rate) / math.log(2) ** 2 / 64)
            if (remaining_bytes := remaining_bytes - 8 * num_words) < 0 or len(
                levels
            ) == _MAX_LEVELS:
                return BloomCascade(tuple(levels), corrections.advance(level_keys))
            levels.append(
                _build_level(
                    level_keys,
                    len(levels),
                    max(1, round(-math.log2(fp_rate))),
                    num_words,
                )
            )
            matches = BloomCascade((levels[-1],)).members(lookup_keys, "key")
            level_keys, lookup_keys = (
                materialize(
                    matches
                    if len(levels) > 1
                    else _exclude_listed_keys(matches, level_keys)
                ),
                level_keys,
            )
    return BloomCascade(tuple(levels))


def _exclude_listed_keys(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the distinct unlisted ``keys``. Map-side aggregation collapses hot keys before the shuffle."""
    combined = keys.withColumn("listed", F.lit(False)).union(
        listed.withColumn("listed", F.lit(True))
    )
    return (
        combined.groupBy("key")
        .agg(F.bool_or("listed").alias("listed"))
        .filter("not listed")
        .select("key")
    )


def _build_level(
    keys: DataFrame, level_index: int, num_probes: int, num_words: int
) -> BloomLevel:
    def emit_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = _bit_positions(
                _hash_pairs_to_numpy(batch[0]), level_index, num_probes, num_words
            )
            yield pa.record_batch(
                [array.ravel().view(np.int64) for array in positions],
                ["word_no", "bit"],
            )

    bits = keys.select(_hash_pair(F.col("key")).alias("hashes")).mapInArrow(
        emit_bit_positions, "word_no long, bit long"
    )
    nonzero_words = bits.groupBy("word_no").agg(F.bit_or("bit")).toArrow()
    words = np.zeros(num_words, np.uint64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
    return BloomLevel(
        level_index, num_probes, keys.sparkSession.sparkContext.broadcast(words)
    )


def _hash_pair(key: Column) -> Column:
    return F.array(F.xxhash64(key), F.xxhash64(F.lit(1), key))


def _hash_pairs_to_numpy(hashes: pa.ListArray) -> np.ndarray:
    return hashes.flatten().to_numpy().view(np.uint64).reshape(-1, 2)


def _bit_positions(
    hashes: np.ndarray, level_index: int, num_probes: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key and probe. Salting keeps the levels independent."""
    salts = mix_hash64(
        np.arange(num_probes, dtype=np.uint64) + np.uint64((level_index + 1) << 32)
    )
    probe_hashes = mix_hash64(mix_hash64(hashes[:, :1] ^ salts) + hashes[:, 1:])
    return (probe_hashes >> np.uint64(6)) % np.uint64(num_words), np.uint64(1) << (
        probe_hashes & np.uint64(63)
    )
