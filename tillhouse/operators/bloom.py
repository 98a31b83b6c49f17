"""A blocked Bloom filter stored as a DataFrame of 64-bit words.

All bits of a key are in one word (Putze, Sanders and Singler, 2007). Building the filter is then a
``bit_or`` aggregate and probing it is an equi-join, so it never has to fit on one machine.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join

# Five keys per word and five bits per key give under 1% false positives at 3.2 bytes per key, index included.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5

# Broadcast size limits: 16 MB of key hashes, or a 64 MB filter.
MAX_BROADCAST_HASHES = 2_000_000
MAX_BROADCAST_KEYS = 20_000_000


def _word_index(keys: Sequence[str], word_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(word_count))


def _bit_mask(keys: Sequence[str]) -> Column:
    second_hash = F.xxhash64(F.lit(1), *keys)
    positions = [
        F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _all_bits_set(keys: Sequence[str]) -> Column:
    return F.coalesce(
        _bit_mask(keys).bitwiseAND(F.bitwise_not("bits")) == 0, F.lit(False)
    )


class BloomFilter(NamedTuple):
    """A filter of ``word_count`` words. ``words`` has one (``word``, ``bits``) row per non-zero word."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_count: int) -> "BloomFilter":
        """Build a filter over the ``keys`` of ``df``, sized for about ``row_count`` rows."""
        word_count = row_count // _KEYS_PER_WORD + 1
        words_df = df.groupBy(_word_index(keys, word_count).alias("word")).agg(
            F.bit_or(_bit_mask(keys)).alias("bits")
        )
        return cls(words_df, word_count)

    def flag(self, df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column that is true for every key in the filter, with about 1% false positives."""
        probed_df = skew_join(
            df.withColumn("word", _word_index(keys, self.word_count)),
            self.words,
            "word",
            "left",
        )
        return probed_df.select(*df.columns, _all_bits_set(keys).alias(name))


def bloom_prefilter(
    history_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most ``history_df`` rows whose key isn't in ``incoming_df``, without shuffling the history.

    Joining a batch to years of history then shuffles about a batch's worth of rows, and no match
    is ever dropped. Key hashes are broadcast for a small batch, and a Bloom filter for a larger
    one. If even the filter would be too large to broadcast, the history is returned unfiltered.
    False positives are possible at any batch size, so an exact join must follow.
    """
    incoming_keys_df = incoming_df.select(
        [F.col(key).cast(history_df.schema[key].dataType) for key in keys]
    )
    row_count = incoming_keys_df.count()
    if row_count > MAX_BROADCAST_KEYS:
        return history_df
    if row_count <= MAX_BROADCAST_HASHES:
        hashes_df = incoming_keys_df.select(F.xxhash64(*keys).alias("wanted_hash"))
        return history_df.join(
            F.broadcast(hashes_df),
            F.xxhash64(*keys) == F.col("wanted_hash"),
            "left_semi",
        )
    words_df, word_count = BloomFilter.of(incoming_keys_df, keys, row_count)
    probed_df = history_df.withColumn("word", _word_index(keys, word_count)).join(
        F.broadcast(words_df), "word"
    )
    return probed_df.filter(_all_bits_set(keys)).select(history_df.columns)
