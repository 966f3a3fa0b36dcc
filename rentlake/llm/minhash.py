"""Near-duplicate detection using b-bit MinHash on word shingles, verified by exact Jaccard similarity."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rentlake.llm.binomial import binomial_cdf
from rentlake.llm.columns import map_column, text_or_empty, with_struct_fields
from rentlake.llm.joining import bloom_filter_join
from rentlake.llm.tiles import find_linked_components
from rentlake.llm.words import windows
from rentlake.operators.components import connected_components
from rentlake.operators.tasks import register_pickle_by_value
from rentlake.storage.scratch import materialize

register_pickle_by_value(__name__)

_SHINGLES_PER_BATCH = 128
_PARITY_BITS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their `shingle_words`-word shingle sets is
    at least `percent` / 100. A signature stores the lowest `bits` bits of each of `minima` MinHash values. The
    LSH bands and the estimate cutoff are chosen so that each has a false negative probability of at most
    `miss` for a pair exactly at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    minima: int = 256
    bits: int = 2
    miss: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 1 <= self.bits <= 16
            and self.shingle_words > 0
            and 0 < self.miss < 1
        ):
            raise ValueError(f"Out of range: {self}")
        if self.minima < 64 or self.minima % 64:
            raise ValueError("minima must be a positive multiple of 64")

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and hashes per band, using the widest bands that satisfy the `miss` bound."""
        for width in range(self.minima, 0, -1):
            for bands in range(1, self.minima // width + 1):
                if (1 - (self.percent / 100) ** width) ** bands <= self.miss:
                    return bands, width
        raise ValueError(
            f"{self.minima} minima are too few for a similarity of {self.percent} percent"
        )

    def corrected(self, matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a count of matching hashes to a similarity estimate, correcting for random b-bit collisions."""
        collision_prob = 0.5**self.bits
        return (matches / self.minima - collision_prob) / (1 - collision_prob)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the similarity of signature pairs. Each signature holds `bits` bit planes of 64-bit words."""
        mismatches = np.bitwise_or.reduce(left ^ right, axis=-2)
        return self.corrected(
            self.minima - np.bitwise_count(mismatches).sum(axis=-1, dtype=np.int64)
        )

    def least_estimate(self) -> float:
        """Return the estimated similarity below which a candidate pair is pruned."""
        match_prob = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        return self.corrected(
            next(
                n
                for n in range(self.minima + 1)
                if binomial_cdf(n, self.minima, match_prob) > self.miss
            )
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct ASCII-lowercased shingles. Fewer than `shingle_words` words form a single shingle."""
        words = text.lower().split()
        return set(map(b" ".join, windows(words, min(self.shingle_words, len(words)))))


def with_sketches(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Add `n_shingles`, a `fingerprint` of the word sequence, the packed `signature` and its LSH keys (`bands`).

    The last three are null for a text without words.
    """
    schema = (
        "n_shingles bigint, fingerprint binary, signature binary, bands array<bigint>"
    )
    make_sketcher = partial(_make_sketcher, similarity, *similarity.banding())
    return with_struct_fields(
        docs, map_column(text_or_empty(text).cast("binary"), schema, make_sketcher)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = 1024,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row's integer `key`, `n_shingles`, `component_id` (the minimum key in its component) and `kept`.

    1. Texts with the same word sequence are deduplicated, so exact duplicates need no comparisons.
    2. Texts that share an LSH band become candidates, and their similarity is estimated from their
       signatures. Pairs that pass the cutoff are grouped into candidate clusters by connected components.
    3. Only texts in those clusters are shuffled, and pairs are linked if exact Jaccard similarity confirms them.

    Buckets and clusters are compared in tiles of two blocks, each limited to roughly `block_rows` rows and
    `block_bytes` bytes. Group sizes are not capped, pairs are never emitted, and no link relies on an estimate alone.

    Texts that are null or have no words have no shingles and match nothing. The threshold is inclusive. Rows
    with the same key are treated as one document, and each gets that document's result. Rows with a null key
    match nothing and are kept, with a null `component_id`. Other columns are ignored.
    """
    rows = docs.select(
        F.col(key).cast("bigint").alias("node"), text_or_empty(text).alias("text")
    )
    sketches = materialize(with_sketches(rows, similarity).drop("text"))
    valid_sketches = sketches.filter(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )

    key_ranges = valid_sketches.groupBy("fingerprint").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    duplicates = valid_sketches.join(
        materialize(key_ranges.filter("first < last")), "fingerprint"
    ).filter("node > first")
    duplicates = materialize(duplicates.select("node", "first", "fingerprint"))
    deduplicated = bloom_filter_join(
        valid_sketches, duplicates, ["node", "fingerprint"], "left_anti"
    )

    min_estimate = similarity.least_estimate()
    row_weight = F.lit(1 / block_rows)
    candidates = _find_shared_buckets(deduplicated)
    signatures = materialize(
        bloom_filter_join(
            deduplicated.select("node", "signature"), candidates, ["node"], "left_semi"
        )
    )
    make_predicate = partial(_make_estimate_predicate, similarity, min_estimate)
    clusters = find_linked_components(
        candidates.join(signatures.distinct(), "node"), make_predicate, row_weight
    )

    cluster_signatures = materialize(
        clusters.withColumnRenamed("component", "group")
        .join(signatures, "node")
        .distinct()
    )
    cluster_docs = bloom_filter_join(
        rows.withColumn("text", F.col("text").cast("binary")),
        cluster_signatures,
        ["node"],
    )
    doc_weight = F.least(
        F.greatest(F.length("text") / block_bytes, row_weight), F.lit(1.0)
    )
    verified = find_linked_components(
        cluster_docs,
        partial(_make_exact_predicate, similarity, min_estimate),
        doc_weight,
    )

    components = materialize(
        connected_components(
            verified.union(duplicates.select("node", "first")).toDF("a", "b")
        )
    )
    component = F.coalesce("component", "node")
    return sketches.join(components, "node", "left").select(
        F.col("node").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups`, with all their columns, deduplicated by key."""
    groups = find_near_duplicate_groups(
        docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), similarity
    )
    key_stats = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    duplicate_keys = materialize(affected_keys.filter("kept").select("doc_id"))
    rows = docs.select(F.col(key).alias("doc_id"), F.struct("*").alias("row"))
    deduplicated = (
        bloom_filter_join(rows, duplicate_keys, ["doc_id"])
        .groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")))
    )
    return (
        bloom_filter_join(rows, affected_keys, ["doc_id"], "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the (`node`, `group`) memberships of all LSH buckets with more than one member."""
    buckets = sketches.select("node", F.explode("bands").alias("group"))
    shared_buckets = materialize(
        buckets.groupBy("group").count().filter("count > 1").select("group")
    )
    return materialize(bloom_filter_join(buckets, shared_buckets, ["group"]))


def _make_sketcher(
    similarity: SimilarityConfig, bands: int, width: int
) -> Callable[[list[bytes]], list[tuple]]:
    rng = np.random.default_rng(similarity.seed)
    multipliers, band_multipliers = rng.integers(
        1 << 64, size=(2, similarity.minima), dtype=np.uint64
    ) | np.uint64(1)
    # Multiply-shift hashing: the hash is the upper half of the product, so its low bits start at bit 32.
    bit_shifts = np.arange(32, 32 + similarity.bits, dtype=np.uint64)[:, None]

    def compute_sketch(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        if not shingles:
            return 0, None, None, None
        hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
        minhashes = hashes[0] * multipliers
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            np.minimum(
                minhashes,
                (hashes[start : start + _SHINGLES_PER_BATCH, None] * multipliers).min(
                    axis=0
                ),
                out=minhashes,
            )
        return (
            len(shingles),
            hashlib.blake2b(b" ".join(text.lower().split()), digest_size=16).digest(),
            np.packbits(
                (minhashes >> bit_shifts & np.uint64(1)).astype(bool)
            ).tobytes(),
            (minhashes * band_multipliers)[: bands * width]
            .reshape(bands, width)
            .sum(axis=1)
            .view(np.int64),
        )

    return lambda texts: list(map(compute_sketch, texts))


def _make_estimate_predicate(
    similarity: SimilarityConfig, least: float, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    signatures = np.frombuffer(
        b"".join(rows["signature"].to_pylist()), np.uint64
    ).reshape(len(rows), similarity.bits, -1)
    return (
        lambda left, right: similarity.estimate(signatures[left], signatures[right])
        >= least
    )


def _make_exact_predicate(
    similarity: SimilarityConfig, least: float, rows: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build an exact Jaccard predicate with two cheaper prefilters: the MinHash estimate and a guaranteed upper bound.

    Each shingle flips one bit in its text's parity bitmap, so the Hamming distance between two bitmaps is at
    most the number of unshared shingles. This prunes most pairs that fall just below the threshold.
    """
    passes_estimate = _make_estimate_predicate(similarity, least, rows)
    texts = rows["text"]
    percent = similarity.percent
    shingles: dict[int, set[bytes]] = {}
    sizes = np.zeros(len(rows), np.int64)
    parities = np.zeros((len(rows), _PARITY_BITS // 64), np.uint64)

    def cache_shingles(indices: np.ndarray) -> None:
        for row in indices[sizes[indices] == 0].tolist():
            shingles[row] = similarity.shingles(texts[row].as_py())
            flips = np.bincount(
                np.fromiter(map(hash, shingles[row]), np.int64) % _PARITY_BITS,
                minlength=_PARITY_BITS,
            )
            sizes[row], parities[row] = len(shingles[row]), np.packbits(flips % 2).view(
                np.uint64
            )

    def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = passes_estimate(left, right)
        left, right = left[is_match], right[is_match]
        cache_shingles(left)
        cache_shingles(right)
        total = sizes[left] + sizes[right]
        overlap = (
            total
            - np.bitwise_count(parities[left] ^ parities[right]).sum(
                axis=1, dtype=np.int64
            )
        ) // 2
        might_match = 100 * overlap >= percent * (total - overlap)
        overlap[might_match] = [
            len(shingles[a] & shingles[b])
            for a, b in zip(left[might_match].tolist(), right[might_match].tolist())
        ]
        is_match[np.flatnonzero(is_match)] = 100 * overlap >= percent * (
            total - overlap
        )
        return is_match

    return are_near_duplicates
