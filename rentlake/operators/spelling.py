"""Match strings at edit distance 1 without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATTERN_COLUMNS = ["gap", "rest"]


def with_gap_patterns(df: DataFrame, text_column: str) -> DataFrame:
    """Explode each row into its wildcard patterns, with the gap either replacing a code point or being inserted.

    `PATTERN_COLUMNS` hold the gap's index and a SHA-256 digest of the remaining text. Two distinct strings
    share a pattern if and only if inserting, deleting or replacing one code point makes them equal.
    """
    gap = F.col("gap")
    deletion_variant = F.concat(
        F.left(text_column, gap), F.substr(text_column, gap + 2)
    )
    variants = F.when(
        gap < F.length(text_column), F.array(text_column, deletion_variant)
    ).otherwise(F.array(text_column))
    return (
        df.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(text_column))))
        .withColumn("rest", F.explode(variants))
        .withColumn("rest", F.unhex(F.sha2("rest", 256)))
    )


def build_one_edit_edges(
    df: DataFrame, partition_keys: Sequence[str], text_column: str, node_column: str
) -> DataFrame:
    """Build edges (`a`, `b`) between nodes that share `partition_keys` and whose strings are at edit distance 1.

    Strings sharing a pattern are all adjacent, so linking each to the minimum node gives the same connected
    components as linking all pairs. For distinct strings, a pattern has at most one row per Unicode character.
    """
    min_node = F.min(node_column).over(
        Window.partitionBy(*partition_keys, *PATTERN_COLUMNS)
    )
    edges = with_gap_patterns(df, text_column).select(
        min_node.alias("a"), F.col(node_column).alias("b")
    )
    return edges.filter(F.col("a") != F.col("b"))
