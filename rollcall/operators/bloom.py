"""Bloom filtering to select a few rows from a large table without shuffling the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.sources.scratch import materialize

# Maximum number of 64-bit words in the broadcast Bloom filter.
BLOOM_FILTER_WORDS = 1 << 22


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup_keys: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in the single-column ``lookup_keys`` and those whose key is not.

    Uses a broadcast blocked Bloom filter of at most ``words`` rows, so ``df`` is not shuffled. At the default size,
    the false positive rate is about 1% at 25 million lookup keys and rises beyond that. False positives cost time but
    do not affect results.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        bit1, bit2, bit3 = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                F.shiftright(hashed, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (46, 52, 58)
        )
        return F.pmod(hashed, F.lit(words)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    word_index, mask = hash_to_word_and_mask(lookup_keys[0])
    bloom_filter = materialize(
        lookup_keys.groupBy(word_index.alias("word")).agg(
            F.bit_or(mask).alias("filled")
        )
    )
    word_index, mask = hash_to_word_and_mask(key)
    probe_df = df.select(
        F.struct("*").alias("row"), word_index.alias("word"), mask.alias("bits")
    )
    probe_df = probe_df.join(F.broadcast(bloom_filter), "word", "left")
    might_contain = F.col("filled").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))
    return probe_df.filter(might_contain).select("row.*"), probe_df.filter(
        ~might_contain
    ).select("row.*")
