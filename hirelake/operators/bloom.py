"""A Bloom filter stored as a DataFrame, so it can be built and probed in parallel at any size.

Each key sets a few bits of one 64-bit word (a blocked filter; Putze, Sanders and Singler, 2007). At
two bytes per key, the false positive rate is about 1 in 250.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hirelake import settings
from hirelake.functions.text import fingerprint
from hirelake.schemas import LONG, schema

BLOOM_FILTER_SCHEMA = schema(word_count=LONG, first_word=LONG, words=ArrayType(LONG))

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_WORDS_PER_ROW = 64


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the ``keys`` columns of ``df``. Nulls are treated as regular values."""
    return _build_bitset(
        df, keys, df.count() // _KEYS_PER_WORD + _WORDS_PER_ROW, _BITS_PER_KEY
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``batch``, plus false positives, without shuffling ``df``.

    A Bloom filter of the batch's keys is broadcast. Its size is capped at ``spark.hirelake.broadcastBytes``;
    beyond that capacity, the false positive rate gradually increases.
    """
    key_count = batch.agg(F.approx_count_distinct(fingerprint(*keys))).first()[0] + 1
    num_words = min(
        key_count + _WORDS_PER_ROW, settings.broadcast_bytes(df.sparkSession) // 8
    )
    bits_per_key = min(
        _BITS_PER_KEY, max(1, round(math.log(2) * 64 * num_words / key_count))
    )
    word_index, mask = _word_index_and_mask(keys, F.lit(num_words), bits_per_key)
    offset = (word_index % _WORDS_PER_ROW).cast("int")
    bitset = (
        _build_bitset(batch, keys, num_words, bits_per_key)
        .select("first_word", "words")
        .toDF("_first_word", "_words")
    )
    might_contain = (word_index - offset == F.col("_first_word")) & (
        F.col("_words")[offset].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bitset), might_contain, "left_semi")


def _build_bitset(
    df: DataFrame, keys: Sequence[str], num_words: int, bits_per_key: int
) -> DataFrame:
    word_count = F.lit(num_words).cast("bigint")
    word_index, mask = _word_index_and_mask(keys, word_count, bits_per_key)
    words = df.groupBy(word_index.alias("word_no")).agg(F.bit_or(mask).alias("word"))
    offset = F.col("word_no") % _WORDS_PER_ROW
    packed = words.groupBy((F.col("word_no") - offset).alias("first_word")).agg(
        F.map_from_entries(F.collect_list(F.struct(offset.cast("int"), "word"))).alias(
            "by_offset"
        )
    )
    offsets = F.sequence(F.lit(0), F.lit(_WORDS_PER_ROW - 1))
    dense = F.transform(
        offsets,
        lambda index: F.coalesce(F.try_element_at("by_offset", index), F.lit(0)),
    )
    return packed.select(
        word_count.alias("word_count"), "first_word", dense.alias("words")
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Return the distinct ``keys`` of ``df`` with ``flag_col``, which is false only for keys not in the filter."""
    word_index, mask = _word_index_and_mask(
        keys, F.lit(bloom_filter.agg(F.max("word_count")).first()[0] or 1)
    )
    words = bloom_filter.select(
        "first_word", F.posexplode("words").alias("offset", "word")
    )
    probed = (
        df.select(*keys)
        .distinct()
        .join(words, word_index == F.col("first_word") + F.col("offset"), "left")
    )
    return probed.select(
        *keys, F.col("word").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
    )


def _word_index_and_mask(
    keys: Sequence[str], word_count: Column, bits_per_key: int = _BITS_PER_KEY
) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    key_hash = fingerprint(*keys)
    # shiftleft uses only the lowest six bits of the shift amount.
    shifts = [F.hash(key_hash, F.lit(index)) for index in range(bits_per_key)]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    ]
    return F.pmod(key_hash, word_count), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )
