"""Connected components of a graph with 64-bit node IDs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.tasks import register_pickle_by_value
from rentlake.storage.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label each `node` in the undirected edges (`a`, `b`) with its `component`, the smallest reachable node ID.

    Each task computes local components for its partition. Nodes that appear in several partitions link
    those components, and the links form a smaller graph that is solved recursively. Long chains therefore
    take a few recursion levels rather than one iteration per edge, and range partitioning splits the
    edges of high-degree nodes across tasks.
    """
    edges = materialize(
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    partitioned_edges = (
        edges.repartitionByRange(num_partitions, "b", "a")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_labels = partitioned_edges.mapInArrow(
        _merge_partition_edges, "node bigint, component bigint"
    )
    if num_partitions == 1:
        return local_labels

    local_labels = materialize(local_labels)
    min_labels = materialize(
        local_labels.groupBy("node").agg(F.min("component").alias("piece"))
    )
    cross_edges = local_labels.join(min_labels, "node").select(
        F.col("piece").alias("a"), F.col("component").alias("b")
    )
    merged_labels = connected_components(
        cross_edges.filter(F.col("a") != F.col("b")).distinct(), edges_per_task
    )
    return min_labels.join(
        merged_labels.withColumnRenamed("node", "piece"), "piece", "left"
    ).select("node", F.coalesce("component", "piece").alias("component"))


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, indices = np.unique(
        np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
    )
    a, b = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
