"""Selective joins that prefilter a large table with a Bloom filter to avoid shuffling unmatched rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.storage.scratch import materialize

# Maximum number of rows in the Bloom filter (two integers each), regardless of the number of keys.
_WORDS = 1 << 22
_BITS_PER_KEY = 3


def bloom_filter_join(
    rows: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Compute `rows.join(right, on, how)` for an inner, left, left_semi or left_anti join.

    `right` should already be materialized. Its join keys are broadcast as a Bloom filter of bounded size, and
    only rows that pass the filter enter the exact join. Beyond roughly a hundred million keys the filter
    saturates, and this degrades to a regular join.
    """
    word_idx, mask = _bloom_word_and_mask([right[name] for name in on])
    bloom_filter = F.broadcast(
        materialize(
            right.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
        )
    )
    word_idx, mask = _bloom_word_and_mask(
        [rows[name].cast(right.schema[name].dataType) for name in on]
    )
    might_match = (word_idx == bloom_filter["word"]) & (
        mask.bitwiseAND(bloom_filter["bits"]) == mask
    )
    joined = rows.join(bloom_filter, might_match, "left_semi").join(right, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def _bloom_word_and_mask(key: list[Column]) -> tuple[Column, Column]:
    def hash_key(seed: int, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(num_buckets))

    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, hash_key(seed, 64).cast("int"))
        for seed in range(_BITS_PER_KEY)
    )
    return hash_key(_BITS_PER_KEY, _WORDS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
