"""Deterministic fold assignment and bounded stratified sampling for model training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 53


def assign_fold(key: str, n_folds: int) -> Column:
    """Return a row's zero-based fold: the CRC-32 of its key as a string, modulo `n_folds`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n_folds


def count_by_class(df: DataFrame, class_col: str, max_classes: int) -> dict:
    """Count rows per non-null value of `class_col`. Raise ValueError if there are more than `max_classes` values."""
    counts = (
        df.filter(F.col(class_col).isNotNull())
        .groupBy(class_col)
        .count()
        .limit(max_classes + 1)
        .collect()
    )
    if len(counts) > max_classes:
        raise ValueError(
            f"Column {class_col} has more than {max_classes} different values"
        )
    return dict(map(tuple, counts))


def downsample_classes(
    df: DataFrame, class_col: str, class_counts: Mapping, key: str, size: int
) -> DataFrame:
    """Downsample each class in `class_counts` to about twice `size` rows by key hash, without a shuffle."""
    if not class_counts:
        return df.limit(0)
    fractions = F.create_map(
        *(
            F.lit(x)
            for label, count in class_counts.items()
            for x in (label, (2 * size + 50) / count)
        )
    )
    return df.filter(_uniform_hash(key) < fractions[F.col(class_col)])


def sample_per_class(
    df: DataFrame, class_col: str, class_counts: Mapping, key: str, size: int
) -> DataFrame:
    """Sample at most `size` rows per class in `class_counts`, adding `draw`, a 1-based row number by key hash.

    `downsample_classes` runs first, so the window partitions don't grow with the table.
    """
    row_number = F.row_number().over(
        Window.partitionBy(class_col).orderBy(_uniform_hash(key), *df.columns)
    )
    return (
        downsample_classes(df, class_col, class_counts, key, size)
        .withColumn("draw", row_number)
        .filter(F.col("draw") <= size)
    )


def _uniform_hash(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
