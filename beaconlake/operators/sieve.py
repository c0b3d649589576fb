"""A Bloom filter that isolates the few rows that need a shuffle, so the rest can skip it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.sources.scratch import materialize
from beaconlake.sources.tuning import small_tasks

# The filter is capped at 2^20 64-bit words regardless of key count, so it can be broadcast.
WORD_INDEX_BITS = 20
BITS_PER_KEY = 3
HASH_BITS = 40


class Sieve:
    """A Bloom filter over key columns, whose types must be the same wherever it is used.

    It matches every row with an inserted key, including null keys. False positives are possible
    and apply to all rows of a key, so matches need an exact follow-up step. Beyond about 20 million
    keys the false positive rate climbs, which affects performance but not results.
    """

    def __init__(self, columns: Sequence[str], words_df: DataFrame):
        self.columns = columns
        self._words = words_df

    @classmethod
    def of_unmatched(
        cls,
        df: DataFrame,
        other_df: DataFrame,
        keys: Sequence[str],
        id_cols: Sequence[str],
    ) -> "Sieve":
        """Build a filter from the keys of rows in `df` with no match in `other_df` on `id_cols`.

        Rows with equal `id_cols` must have equal keys. Only ids and key hashes are shuffled.
        """
        digest = _hash_key(keys).alias("digest")
        combined_df = df.select(
            digest, *id_cols, F.lit(False).alias("_is_matched")
        ).union(other_df.select(digest, *id_cols, F.lit(True)))
        flagged_df = combined_df.groupBy("digest", *id_cols).agg(
            F.max("_is_matched").alias("_is_matched")
        )
        return cls(keys, _words(flagged_df.filter(~F.col("_is_matched")))).stored()

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Sieve":
        """Build a filter from every key in `keys_df`."""
        return cls(
            keys_df.columns,
            _words(keys_df.select(_hash_key(keys_df.columns).alias("digest"))),
        )

    @classmethod
    def of_repeats(cls, keys_df: DataFrame, threshold: int = 1) -> "Sieve":
        """Build a filter from keys occurring more than `threshold` times, shuffling only hashes."""
        counts_df = keys_df.groupBy(_hash_key(keys_df.columns).alias("digest")).count()
        return cls(
            keys_df.columns, _words(counts_df.filter(F.col("count") > threshold))
        ).stored()

    def stored(self) -> "Sieve":
        """Return a materialized copy of the filter that can be reused without recomputation."""
        with small_tasks(self._words.sparkSession):
            return Sieve(self.columns, materialize(self._words))

    def size(self) -> int:
        """Return the approximate key count, capped at about a million and 0 only if empty."""
        return self._words.count()

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(df, caught=True)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(df, caught=False)

    def _sift(self, df: DataFrame, caught: bool) -> DataFrame:
        hashed_df = df.withColumn("_sieve_digest", _hash_key(self.columns))
        digest = F.col("_sieve_digest")
        joined_df = hashed_df.join(
            F.broadcast(self._words),
            _word_index(digest) == F.col("_sieve_word"),
            "left",
        )
        missing_bits = _mask(digest).bitwiseAND(
            F.bitwise_not(F.coalesce("_sieve_bits", F.lit(0)))
        )
        return joined_df.filter(
            missing_bits == 0 if caught else missing_bits != 0
        ).select(df.columns)


def _hash_key(columns: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _word_index(digest: Column) -> Column:
    return F.shiftright(digest, HASH_BITS - WORD_INDEX_BITS)


def _mask(digest: Column) -> Column:
    offsets = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _words(digests_df: DataFrame) -> DataFrame:
    digest = F.col("digest")
    grouped = digests_df.groupBy(_word_index(digest).alias("_sieve_word"))
    return grouped.agg(F.bit_or(_mask(digest)).alias("_sieve_bits"))
