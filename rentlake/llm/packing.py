"""Split documents into pieces and pack them into training sequences with sum-of-squares bin packing."""

import math
import zlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.llm.columns import slice_batches, text_or_empty
from rentlake.llm.lockstep import PieceEncoder
from rentlake.llm.vocabulary import SPLIT_PATTERN, Vocabulary, word_by_word
from rentlake.operators.tasks import register_pickle_by_value
from rentlake.storage.scratch import materialize

register_pickle_by_value(__name__)

CAPACITY = 2048

# tiktoken's regex engine overflows its stack on very long whitespace runs, so longer words use a fallback encoder.
_MAX_COMPILED_WORD_LENGTH = 100_000


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = CAPACITY,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id` and return rows of `key_col`, `piece`, `start`, `length` and `token_ids`.

    Only documents longer than `capacity` are split. The first piece holds the remainder and the rest are full.
    `start` is the piece's token offset in the document. Special tokens are encoded as their own ids.
    `ids_crc32` is the checksum of the ids as little-endian 32-bit integers, so a packing plan can omit the ids.

    Null or empty text yields one piece containing `end_id`, and long texts or words are never truncated.
    Rows with null or duplicate keys are processed normally, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    if list(vocabulary.id_by_rank) != sorted(vocabulary.id_by_rank):
        raise ValueError("The vocabulary's ids must follow the order of its merges")
    texts = docs.select(
        F.col(key_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    schema = f"key {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids array<int>"
    return texts.mapInArrow(
        partial(_tokenize_and_split, vocabulary, end_id, capacity), schema
    ).withColumnRenamed("key", key_col)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_task: int = 20_000
) -> DataFrame:
    """Pack rows by `length` into contiguous sequences of at most `capacity`, adding `sequence_id` and `offset`.

    Pieces are hash-partitioned on the whole row into shards of about `pieces_per_task`, so all shards get the
    same length distribution. Each shard is packed longest first by `pack_by_sum_of_squares`, leaving about one
    sequence partially filled. Ties are broken by row hash, so input partitioning doesn't affect the result.

    Duplicate rows are all packed and are spread across shards. A row whose length is null, below 1 or above
    `capacity` is kept with null in both output columns. Existing columns with those names are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_shards = max(math.ceil(pieces.count() / pieces_per_task), 1)
    row_counts = (
        pieces.select(F.struct("*").alias("row"))
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
    )
    salt = F.explode(
        F.sequence(F.lit(0), F.least("copies", F.lit(num_shards)) - 1)
    ).alias("turn")
    sharded = row_counts.select(
        "row", "copies", F.xxhash64("row").alias("lot"), salt
    ).select(
        "row",
        "lot",
        F.pmod(F.col("lot") % num_shards + F.col("turn"), F.lit(num_shards))
        .cast("int")
        .alias("shard"),
        F.ceil((F.col("copies") - F.col("turn")) / num_shards).alias("copies"),
        F.coalesce(F.col("row.length").cast("bigint"), F.lit(0)).alias("length"),
    )
    output_schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(capacity, shard), output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, with the start `offsets` of its pieces for attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias("parts")
    return (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.flatten("parts.token_ids").alias("token_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Pack `lengths` in the given order and return the bin and offset of each.

    Open bins are counted by gap (remaining capacity). Each piece goes into the open bin that minimises the
    sum of the squared counts, which favours filling bins and keeping a variety of gap sizes available.
    Ties go to the smallest gap. A new bin is opened only when the piece fits no open bin, because bins
    opened just to vary the gaps would still be half empty at the end of the input.
    """
    # Change in the sum of squares from removing or adding a bin at each gap size. Full bins aren't counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    add_cost[0] = 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    placements, num_bins = [], 0

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    for length in lengths:
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity - length + 1]).argmin()
        )
        if bins_by_gap[gap]:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        else:
            bin_id, gap, num_bins = num_bins, capacity, num_bins + 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            update_costs(gap - length)
        placements.append((bin_id, capacity - gap))
    return placements


def _pack_shard(capacity: int, shard: pa.Table) -> pa.Table:
    lengths = shard["length"].to_numpy()
    order = np.lexsort((shard["lot"].to_numpy(), -lengths))
    order = np.repeat(order, shard["copies"].to_numpy()[order])
    is_valid = (lengths[order] >= 1) & (lengths[order] <= capacity)
    placements = np.zeros((len(order), 2), np.int64)
    placements[is_valid] = np.reshape(
        pack_by_sum_of_squares(lengths[order][is_valid].tolist(), capacity), (-1, 2)
    )
    return pa.table(
        {
            "row": shard["row"].take(order),
            "sequence_id": pa.array(
                (shard["shard"][0].as_py() << 32) + placements[:, 0], mask=~is_valid
            ),
            "offset": pa.array(placements[:, 1], mask=~is_valid),
        }
    )


def _make_tokenizer(vocabulary: Vocabulary, end_id: int) -> Callable[[str], np.ndarray]:
    encoding = tiktoken.Encoding(
        "pieces",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ids,
        special_tokens={},
    )
    get_fallback_encoder = cache(partial(PieceEncoder, vocabulary))

    @word_by_word
    def encode_words(word: str) -> bytes:
        if len(word) > _MAX_COMPILED_WORD_LENGTH:
            return (
                get_fallback_encoder()([vocabulary.split(word)])
                .values.to_numpy()
                .tobytes()
            )
        return array("i", encoding.encode_ordinary(word)).tobytes()

    def tokenize(text: str) -> np.ndarray:
        parts = vocabulary.around_special(text)
        ids = array("i")
        for ordinary_text, special_id in zip(
            parts[::2], [*map(vocabulary.special.get, parts[1::2]), end_id]
        ):
            ids.frombytes(b"".join(encode_words(ordinary_text)))
            ids.append(special_id)
        return np.frombuffer(ids, np.int32)

    return tokenize


def _tokenize_and_split(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenize = _make_tokenizer(vocabulary, end_id)
    for batch in slice_batches(batches):
        tokenized_docs = [tokenize(text) for text in batch["text"].to_pylist()]
        row_indices, piece_indices, starts, ends = np.array(
            [
                (row_index, piece_index, max(end - capacity, 0), end)
                for row_index, ids in enumerate(tokenized_docs)
                for piece_index, end in enumerate(
                    reversed(range(len(ids), 0, -capacity))
                )
            ]
        ).T
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        ids = np.concatenate(tokenized_docs, dtype="<i4")
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids_crc32": list(map(zlib.crc32, np.split(ids, offsets[1:-1]))),
                "token_ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )
