"""Bootstrap resampling of group means, without multiplying rows by the number of resamples."""

from collections.abc import Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.operators.tasks import register_pickle_by_value, repartition_by_keys

register_pickle_by_value(__name__)

# 32-bit values fall into at most 2**12 blocks of at most 2**20 distinct values.
_BLOCK_BITS = 20
_DRAWS_PER_BATCH = 4_000_000


def bootstrap_means(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Return a `means` array per key: for each resample, the mean of n draws with replacement from its n values.

    `counts` holds the `count` of each distinct 32-bit value of `value_col` per key. Values are bucketed into
    blocks by range. Each resample allocates its n draws across blocks, then across the values in each block.
    Every block recomputes the first step from the key's seed, so blocks can run in separate tasks and still
    sum to an exact multinomial resample that is deterministic regardless of partitioning or task retries.
    """

    @F.arrow_udf("array<double>")
    def contributions_udf(
        key_hash: pa.Array, block: pa.Array, layout: pa.Array, histogram: pa.Array
    ) -> pa.Array:
        contributions = [
            _compute_block_contributions(
                [seed, hash_value % 2**64],
                block_id,
                _fields_to_numpy(blocks),
                _fields_to_numpy(values),
                num_resamples,
            )
            for hash_value, block_id, blocks, values in zip(
                key_hash.to_pylist(), block.to_pylist(), layout, histogram
            )
        ]
        return pa.array(contributions, pa.list_(pa.float64()))

    block_key = [*keys, "block"]
    counts = counts.withColumn("block", F.shiftright(value_col, _BLOCK_BITS))
    layout = F.sort_array(
        F.collect_list(F.struct("block", "size")).over(Window.partitionBy(*keys))
    )
    layouts = (
        counts.groupBy(*block_key)
        .agg(F.sum("count").alias("size"))
        .withColumn("layout", layout)
    )
    sorted_contributions = F.sort_array(F.collect_list(F.struct("block", "shares")))[
        "shares"
    ]
    means = F.aggregate(
        sorted_contributions,
        F.array_repeat(F.lit(0.0), num_resamples),
        lambda acc, x: F.zip_with(acc, x, add),
    )
    return (
        repartition_by_keys(counts, *block_key)
        .groupBy(*block_key)
        .agg(
            F.sort_array(F.collect_list(F.struct(value_col, "count"))).alias("content")
        )
        .join(layouts, block_key, "left")
        .withColumn(
            "shares", contributions_udf(F.xxhash64(*keys), "block", "layout", "content")
        )
        .groupBy(*keys)
        .agg(means.alias("means"))
    )


def _fields_to_numpy(entries: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in entries.values.flatten()]


def _compute_block_contributions(
    key_seed: list[int],
    block_id: int,
    layout: list[np.ndarray],
    histogram: list[np.ndarray],
    num_resamples: int,
) -> np.ndarray:
    """Compute one block's contribution to its key's mean in each resample."""
    (block_ids, sizes), (values, counts) = layout, histogram
    index = int(np.searchsorted(block_ids, block_id))
    total = sizes.sum()
    draws = np.random.default_rng([*key_seed, 0]).multinomial(
        total, sizes / total, num_resamples
    )[:, index]
    rng = np.random.default_rng([*key_seed, index + 1])
    probabilities = counts / counts.sum()
    chunks = np.array_split(draws, 1 + num_resamples * len(values) // _DRAWS_PER_BATCH)
    return np.concatenate(
        [
            (rng.multinomial(chunk, probabilities) * (values / total)).sum(axis=1)
            for chunk in chunks
        ]
    )
