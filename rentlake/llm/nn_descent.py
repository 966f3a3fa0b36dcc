"""Near-duplicate embedding detection with NN-descent, which searches the neighbours of each point's neighbours."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm import binomial
from rentlake.llm import neighbour_search as search
from rentlake.llm.tiles import assign_tiles
from rentlake.operators.components import connected_components
from rentlake.storage.scratch import materialize, materialize_all

_log = logging.getLogger(__name__)

# Two trees split a near-duplicate group at different boundaries, so their overlapping leaves reconnect it.
_CLUSTER_TREES = range(2)
# Maximum probability that a sampled audit passes an attempt whose recall is too low.
_AUDIT_ERROR = 0.05
_HASH_BUCKETS = 1 << 32


@dataclass(frozen=True)
class DescentConfig:
    """Tuning parameters for NN-descent and its recall audit.

    Each point tracks its nearest `neighbours`, initialised from its leaves in `trees` random projection trees
    and refined for up to `max_steps` iterations. The audit counts links by brute force for a `probe_share` fraction
    of the points, or about `probes` points if that is more, in blocks of `probe_block_rows`. The sample doubles,
    up to all points, while too few probes have links to assess recall. Until the audit confirms `min_recall`,
    the search retries with twice as many new trees, for at most `max_attempts` attempts in total.

    A search task compares at most about two blocks at once, of `block_rows` each, or `crowd_block_rows` within
    a dense cluster. Near-duplicates form a dense cluster when at least `crowd_rows` of them share a leaf.
    Overlapping clusters are extracted one per pass; points left after `crowd_passes` use the regular search.
    """

    neighbours: int = 5
    trees: int = 6
    block_rows: int = 256
    crowd_rows: int = 32
    crowd_block_rows: int = 1024
    crowd_passes: int = 3
    max_steps: int = 8
    probes: int = 4000
    min_recall: float = 0.98
    max_attempts: int = 5
    probe_share: float = 0.02
    probe_block_rows: int = 65_536


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    config: DescentConfig = DescentConfig(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's integer key, `n_links`, `component_id` (smallest connected key), `kept` and `audited_recall`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold` and, when `within`
    is given, they have the same non-null value in that column. There are no false positives. Recall is measured
    against brute force, and a warning is logged if `config.min_recall` cannot be confirmed. Rarer links need
    a larger audit sample; with almost none, all pairs are compared.

    Identical vectors are deduplicated before the search. A large group of near-duplicates forms a dense cluster:
    the points within the threshold angle of one centroid. Points within half that angle form its core and are
    guaranteed to link to each other; the rest are compared with their cluster in tiles. All intra-cluster links
    are counted exactly, without emitting each pair.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links, and vectors of
    different dimensions never link. Rows with a duplicate key all get the result for that key's maximum vector.
    A row with a null key is kept, with no links and a null `component_id`. Ties between neighbours are broken
    by key. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not 0 < config.probe_share <= 1:
        raise ValueError("probe_share must be above 0 and at most 1")
    blocking_key = F.col(within) if within else F.lit(0)
    rows = embeddings.select(
        F.col(key_col).cast("bigint").alias("id"),
        F.xxhash64(blocking_key, F.size(vector_col)).alias("space"),
        F.col(vector_col).alias("vector"),
        (blocking_key.isNotNull() & _is_finite_nonzero(F.col(vector_col))).alias(
            "usable"
        ),
    )
    by_id = (
        rows.filter("usable AND id IS NOT NULL")
        .groupBy("id")
        .agg(F.max(F.struct("space", "vector")).alias("value"))
    )
    vectors = materialize(by_id.select("id", "value.*"))
    by_vector = vectors.groupBy("space", "vector")
    unique_vectors = materialize(
        by_vector.agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    )
    points = materialize(_with_dense_clusters(unique_vectors, threshold, config))
    links, recall = find_links(points, threshold, config)

    duplicates = vectors.join(
        materialize(unique_vectors.filter("weight > 1")), ["space", "vector"]
    ).select("id", "node")
    fringe = search.count_fringe_links(
        points.filter("crowded"), config.crowd_block_rows, threshold
    )
    fringe = materialize(
        fringe.groupBy("node", "other").agg(F.sum("n_links").alias("n_links"))
    )
    cluster_edges = (
        fringe.select("node", "other")
        .union(points.select("node", "core"))
        .filter("node != other")
    )
    edges = links.filter("node < other").select("node", "other").union(cluster_edges)
    components = materialize(connected_components(edges.toDF("a", "b")))
    counts = materialize(
        _count_node_links(points, links, fringe).join(components, "node", "left")
    )
    component = F.coalesce("component", "node")
    return (
        rows.select("id")
        .join(duplicates, "id", "left")
        .withColumn("node", F.coalesce("node", "id"))
        .join(counts, "node", "left")
        .select(
            F.col("id").alias(key_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
            F.lit(recall).alias("audited_recall"),
        )
    )


def find_links(
    points: DataFrame, threshold: float, config: DescentConfig = DescentConfig()
) -> tuple[DataFrame, float]:
    """Return the inter-cluster links (`node`, `other`) in both directions, and their audited recall."""
    audit = _RecallAudit(points, threshold, config)
    graph = _NeighbourGraph(points, threshold, config)
    trees = range(_CLUSTER_TREES.stop, _CLUSTER_TREES.stop + config.trees)
    for _ in range(config.max_attempts):
        graph.accept(
            search.find_leaf_candidates(
                points, trees, config.block_rows, config.neighbours, threshold
            )
        )
        for step in range(config.max_steps):
            if not graph.accept(
                graph.neighbours_of_neighbours(salt=f"{trees.start} {step}")
            ):
                break
        recall = audit.recall(graph.links)
        if audit.passes(recall):
            break
        trees = range(trees.stop, trees.stop + 2 * len(trees))
    else:
        message = "The search found %.1f%% of the audited links, too few to show a recall of %.1f%%"
        _log.warning(message, 100 * recall, 100 * config.min_recall)
    return graph.links, recall


class _RecallAudit:
    """Measures recall against the exact link counts of probes, sampled by hash to avoid bias from key patterns.

    Probes without links give no evidence of recall, so the sample grows until a perfect search would pass.
    """

    def __init__(self, points: DataFrame, threshold: float, config: DescentConfig):
        self._min_recall = config.min_recall
        self._share = 0.0
        self._linked_probes = 0
        self._truth = points.limit(0).selectExpr("node", "0L AS links")
        initial_fraction = max(
            config.probe_share, config.probes / max(points.count(), 1)
        )
        sample_hash = F.pmod(F.xxhash64("node"), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
        while self._share < 1 and not self.passes(1.0):
            previous_fraction = self._share
            self._share = min(max(initial_fraction, 2 * self._share), 1.0)
            is_new = (sample_hash >= previous_fraction) & (sample_hash < self._share)
            counts = materialize(
                search.count_exact_links(
                    points, is_new, config.probe_block_rows, threshold
                )
            )
            self._truth = self._truth.union(counts)
            self._linked_probes += counts.count()

    def recall(self, links: DataFrame) -> float:
        """Return the lower of the micro-averaged and macro-averaged recall over the probes."""
        if self._share == 1 and not self._linked_probes:
            # All pairs were compared, so there is no link to miss.
            return 1.0
        found = (
            links.join(self._truth, "node", "left_semi")
            .groupBy("node")
            .agg(F.count("*").alias("found"))
        )
        hits = F.least(F.coalesce("found", F.lit(0)), "links")
        recall = F.least(F.sum(hits) / F.sum("links"), F.avg(hits / F.col("links")))
        return self._truth.join(found, "node", "left").agg(recall).first()[0]

    def passes(self, recall: float) -> bool:
        """Return whether probe recall confirms the minimum overall recall, using a binomial test for a sample."""
        if self._share == 1:
            return recall >= self._min_recall
        missed = math.ceil(round((1 - recall) * self._linked_probes, 6))
        return (
            binomial.binomial_cdf(missed, self._linked_probes, 1 - self._min_recall)
            <= _AUDIT_ERROR
        )


class _NeighbourGraph:
    """The k-NN graph: each node's `nearest` neighbours by `rank`, and all `links` found so far.

    A neighbour list is saturated when even its last entry is a link. It is then expanded to all the node's links.
    Dense cluster members are excluded from the lists. A node near one is compared with the whole cluster instead.
    """

    def __init__(self, points: DataFrame, threshold: float, config: DescentConfig):
        self._points = points
        self._threshold = threshold
        self._descent = config
        empty_edges = points.limit(0).withColumns(
            {"other": F.col("node"), "cosine": F.lit(0.0)}
        )
        self.nearest = empty_edges
        self.links = empty_edges.select("node", "other", "crowded")
        self._visits = empty_edges
        self._link_count = 0

    def accept(self, candidates: DataFrame) -> bool:
        """Merge candidates into the neighbour lists and return whether any new link was found."""
        candidates = materialize(candidates)
        cosine = F.col("cosine")
        in_cluster = F.col("crowded") | F.col("other_crowd").isNotNull()
        nearest = (
            _merge_candidates(self.nearest, candidates.filter(~in_cluster))
            .withColumn(
                "rank",
                F.row_number().over(
                    Window.partitionBy("node").orderBy(cosine.desc(), "other")
                ),
            )
            .filter(F.col("rank") <= self._descent.neighbours)
        )
        links = _add_reverse_edges(
            candidates.filter(cosine >= self._threshold).select(
                "node", "other", in_cluster.alias("crowded")
            )
        )
        # A core spans at most the threshold angle, so a node linked to it is within twice that angle of any member.
        near_cluster = candidates.dropna(subset="other_crowd").filter(
            cosine >= 2 * self._threshold**2 - 1
        )
        cluster_candidates = _merge_candidates(
            self._visits, near_cluster.withColumn("other", F.col("other_crowd"))
        )
        self.nearest, self.links, self._visits = materialize_all(
            nearest, self.links.union(links).distinct(), cluster_candidates
        )
        previous_count, self._link_count = self._link_count, self.links.count()
        return self._link_count > previous_count

    def neighbours_of_neighbours(self, salt: str) -> DataFrame:
        """Generate candidates by local joins among a node's neighbours that may not have been compared yet."""
        kth_neighbours = self.nearest.filter(F.col("rank") == self._descent.neighbours)
        saturated = kth_neighbours.filter(F.col("cosine") >= self._threshold)
        neighbour_groups = self._around_changed_lists().union(
            self._around_enlarged_lists(saturated, salt)
        )
        join_groups = materialize(neighbour_groups.union(self._around_crowds()))
        tiled = assign_tiles(
            join_groups, F.lit(1 / self._descent.block_rows), F.col("settled")
        )
        # A candidate must beat the k-th neighbour by more than rounding error, or that neighbour would be emitted again.
        min_cosines = kth_neighbours.select(
            "node", (F.col("cosine") + 1e-9).alias("bar")
        )
        points = self._points.select("node", "vector", "crowd", "crowded")
        points = points.join(min_cosines, "node", "left").fillna({"bar": -1.0})
        return search.run_local_joins(
            tiled.join(points, "node"), self._descent.neighbours, self._threshold
        )

    def _around_changed_lists(self) -> DataFrame:
        """Build a join group of each node's forward and reverse neighbours, if any is new since the last step."""
        edges = _add_reverse_edges(self.nearest.select("node", "other", "fresh"))
        changed = (
            edges.drop("fresh")
            .distinct()
            .join(edges.filter("fresh").select("node").distinct(), "node")
        )
        return _build_join_groups(changed, "nearest", "node", "other")

    def _around_enlarged_lists(self, saturated: DataFrame, salt: str) -> DataFrame:
        """Build join groups from all links of a few hub nodes.

        Near-duplicates have almost identical expanded lists, so joining each list would be redundant.
        Instead, each saturated node picks its linked node with the smallest hash, and most pick the same hub.
        """
        links = self.links.filter("NOT crowded")
        hub_candidates = links.join(saturated, "node", "left_semi").groupBy("node")
        hubs = hub_candidates.agg(
            F.min_by("other", F.xxhash64("other", F.lit(salt))).alias("hub")
        )
        hub_links = links.join(
            hubs.select(F.col("hub").alias("node")).distinct(), "node", "left_semi"
        )
        return _build_join_groups(hub_links, "hub", "node", "other")

    def _around_crowds(self) -> DataFrame:
        """Build a join group of each dense cluster's members and the nodes newly found near it."""
        members = _build_join_groups(
            self._points.filter("crowded"), "crowd", "crowd", "node", settled=True
        )
        return _build_join_groups(
            self._visits.filter("fresh"), "crowd", "other", "node"
        ).union(members)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _with_dense_clusters(
    unique_vectors: DataFrame, threshold: float, config: DescentConfig
) -> DataFrame:
    """Add the `crowded` and `in_core` flags and the `crowd` and `core` IDs (smallest member, or the node itself)."""
    members = _empty_memberships(unique_vectors)
    unassigned = unique_vectors
    for _ in range(config.crowd_passes):
        new_members, unassigned = _select_cluster_per_chain(
            unassigned, threshold, config
        )
        members = members.union(new_members)
        if unassigned.count() < config.crowd_rows:
            break
    return unique_vectors.join(members, "node", "left").withColumns(
        {
            "crowded": F.col("crowd").isNotNull(),
            "in_core": F.col("core").isNotNull(),
            "crowd": F.coalesce("crowd", "node"),
            "core": F.coalesce("core", "node"),
        }
    )


def _select_cluster_per_chain(
    unassigned: DataFrame, threshold: float, config: DescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of one cluster per chain of overlapping dense leaves, and the chains' remaining points."""
    singletons = unassigned.withColumns(
        {"crowd": F.col("node"), "crowded": F.lit(False)}
    )
    leaves = materialize(
        search.find_dense_leaves(
            singletons, _CLUSTER_TREES, config.block_rows, config.crowd_rows, threshold
        )
    )
    if leaves.isEmpty():
        return _empty_memberships(unassigned), unassigned.limit(0)
    leaves = leaves.withColumn("first", F.array_min("nodes"))
    components = connected_components(
        leaves.select(F.col("first").alias("a"), F.explode("nodes").alias("b"))
    )
    centroids = materialize(
        leaves.groupBy(F.col("first").alias("component")).agg(
            F.max("centre").alias("centre")
        )
    )
    cosine = F.coalesce(
        F.try_divide(_dot("vector", "centre"), F.sqrt(_dot("vector", "vector"))),
        F.lit(0.0),
    )
    scored = (
        unassigned.join(components, "node")
        .join(centroids, "component")
        .select("node", "component", cosine.alias("cosine"))
    )
    scored = materialize(scored)
    in_cluster = F.col("cosine") >= threshold
    in_core = F.col("cosine") >= search.half_angle_cosine(threshold)
    id_aggs = F.min("node").alias("crowd"), F.min(F.when(in_core, F.col("node"))).alias(
        "core"
    )
    assigned = scored.filter(in_cluster).join(
        materialize(scored.filter(in_cluster).groupBy("component").agg(*id_aggs)),
        "component",
    )
    members = assigned.select(
        "node", "crowd", F.when(in_core, F.col("core")).alias("core")
    )
    return members, unassigned.join(scored.filter(~in_cluster), "node", "left_semi")


def _empty_memberships(points: DataFrame) -> DataFrame:
    return points.limit(0).selectExpr("node", "node AS crowd", "node AS core")


def _dot(left_col: str, right_col: str) -> Column:
    return F.aggregate(
        F.zip_with(left_col, right_col, lambda a, b: a.cast("double") * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node", *edges.columns[2:]))


def _merge_candidates(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate (`node`, `other`) pairs, keeping the highest `cosine` and flagging new pairs as `fresh`."""
    columns = ["node", "other", "cosine"]
    combined = existing.select(*columns, F.lit(False).alias("fresh")).union(
        candidates.select(*columns, F.lit(True))
    )
    return combined.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh")
    )


def _build_join_groups(
    df: DataFrame, kind: str, group_col: str, member_col: str, settled: bool = False
) -> DataFrame:
    group_id = F.xxhash64(F.lit(kind), group_col)
    return df.select(
        group_id.alias("group"),
        F.col(member_col).alias("node"),
        F.lit(settled).alias("settled"),
    )


def _count_node_links(
    points: DataFrame, links: DataFrame, fringe: DataFrame
) -> DataFrame:
    """Return `n_links` per linked node, counting the other vectors in its core and all vectors of linked points."""
    cores = materialize(
        points.groupBy("core")
        .agg((F.sum("weight") - 1).alias("n_links"))
        .filter("n_links > 0")
    )
    weights = points.select(F.col("node").alias("other"), "weight")
    intra_core = points.join(cores, "core")
    inter_cluster = links.join(weights, "other")
    counts = (
        intra_core.select("node", "n_links")
        .union(inter_cluster.select("node", "weight"))
        .union(fringe.drop("other"))
    )
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
