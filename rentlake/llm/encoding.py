"""Byte-level BPE encoding over overlapping chunks, and decoding."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.columns import map_column, slice_batches, text_or_empty
from rentlake.llm.lockstep import PieceEncoder
from rentlake.llm.vocabulary import Splitter, Vocabulary, split_at_boundaries
from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of pre-tokens at the end of a chunk that may differ from those of the full text.
_UNSTABLE_BOUNDARY_PIECES = 3
_IDS_PER_BATCH = 1 << 20
_COPIES_PER_TURN = 64


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `key` and `token_ids` for each row. The ids match those from encoding the text without chunking.

    Long texts are split into chunks of `chunk_chars` that extend `overlap_chars` into the next chunk, then
    distributed and pre-tokenised in parallel. A chunk that starts inside a pre-token is initially misaligned,
    so it is stitched to the previous chunk at their first common boundary. If the overlap has none, scanning
    resumes from the last stable boundary. BPE merges are then applied to the stitched pre-tokens.
    Single-chunk texts need no stitching and are never shuffled.

    Special tokens are treated as ordinary text. Null and empty texts produce no ids. Each input row produces
    one output row, even if its key is null or duplicated. Duplicate long rows are pre-tokenised once, then
    salted into groups of at most `_COPIES_PER_TURN` to avoid skew. Other columns are ignored, regardless of name.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunk_chars must be positive and overlap_chars must not be negative"
        )
    df = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    key_field = f"key {df.schema['key'].dataType.simpleString()}"
    is_long = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)

    token_ids = map_column(
        F.col("text"), "array<int>", partial(_make_single_chunk_encoder, vocabulary)
    )
    encoded_short = df.filter(~is_long).select("key", token_ids.alias("token_ids"))

    # The digest separates chunks of different texts that share a key, and is deterministic across task retries.
    chunks = (
        df.filter(is_long)
        .withColumn("digest", F.sha2("text", 256))
        .mapInArrow(
            partial(_split_into_chunks, chunk_chars, overlap_chars),
            f"{key_field}, digest string, start bigint, text string",
        )
        .groupBy("key", "digest", "start", "text")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "ends",
            map_column(
                F.col("text"), "array<int>", partial(_make_end_finder, vocabulary.split)
            ),
        )
    )
    encoded_long = (
        chunks.withColumn(
            "turn",
            F.explode(
                F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_TURN))
            ),
        )
        .withColumn(
            "copies", F.least(F.col("copies") - F.col("turn"), F.lit(_COPIES_PER_TURN))
        )
        .repartition("key", "digest", "turn")
        .sortWithinPartitions("key", "digest", "turn", "start")
        .mapInArrow(
            partial(_stitch_and_encode, vocabulary),
            f"{key_field}, token_ids array<int>",
        )
    )
    return encoded_short.unionByName(encoded_long).withColumnRenamed("key", key)


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded`: the raw bytes of the tokens, one after the other.

    They are not read as UTF-8, because a run of tokens may begin or end inside a character. No ids give no
    bytes. A list that is null, or holds a null or an id outside the vocabulary, gives null. Every row is
    kept, and a column named `decoded` is replaced.
    """
    tokens_by_id = {token_id: token for token, token_id in vocabulary.ids.items()}
    tokens_by_id |= {
        token_id: token.encode() for token, token_id in vocabulary.special.items()
    }
    unknown_id = max(tokens_by_id) + 1
    tokens = pa.array(
        [tokens_by_id.get(token_id) for token_id in range(unknown_id + 1)], pa.binary()
    )

    def decode_slice(id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_slice(batch_slice)
                for batch_slice in slice_batches(iter([id_lists]))
            ]
        )

    return encoded.withColumn("decoded", decode_batch(ids))


def stitch_chunks(
    chunks: Iterable[tuple[int, str, list[int]]], split: Splitter
) -> Iterator[list[str]]:
    """Yield a text's pre-tokens in batches, given its ordered (start, text, pre-token end offsets) chunks."""
    # `pending` buffers the unemitted text from `position` on; `bounds` holds its known boundaries, starting at 0.
    position, pending, bounds = 0, "", [0]
    for start, text, ends in chunks:
        offset = start - position
        stable_bounds = bounds[: max(len(bounds) - _UNSTABLE_BOUNDARY_PIECES, 1)]
        chunk_bounds = {
            offset + end
            for end in [0, *ends[: bisect_right(ends, stable_bounds[-1] - offset)]]
        }
        common_bounds = chunk_bounds.intersection(
            stable_bounds[bisect_left(stable_bounds, offset) :]
        )
        split_pos = min(common_bounds) if common_bounds else stable_bounds[-1]
        yield split_at_boundaries(pending, bounds[: bisect_right(bounds, split_pos)])
        position = position + split_pos
        pending = (pending + text[len(pending) - offset :])[split_pos:]
        if common_bounds:
            bounds = [
                0,
                *(
                    end + offset - split_pos
                    for end in ends[bisect_right(ends, split_pos - offset) :]
                ),
            ]
        elif len(pending) >= 2 * (bounds[-1] - split_pos):
            bounds = [0, *_find_pretoken_ends(split, pending)]
        else:
            # Rescan only once the buffer has doubled, to keep the cost linear when a pre-token spans many chunks.
            bounds = [
                bound - split_pos for bound in bounds[bisect_left(bounds, split_pos) :]
            ]
    yield (
        split_at_boundaries(pending, bounds)
        if bounds[-1] == len(pending)
        else split(pending)
    )


def _find_pretoken_ends(split: Splitter, text: str) -> list[int]:
    ends = list(accumulate(map(len, split(text))))
    if text and ends[-1:] != [len(text)]:
        raise ValueError("The split pattern must match every character")
    return ends


def _make_end_finder(split: Splitter) -> Callable[[list[str]], list[list[int]]]:
    return lambda texts: [_find_pretoken_ends(split, text) for text in texts]


def _make_single_chunk_encoder(
    vocabulary: Vocabulary,
) -> Callable[[list[str]], pa.ListArray]:
    encode_pieces = PieceEncoder(vocabulary)
    return lambda texts: encode_pieces(list(map(vocabulary.split, texts)))


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row_indices, starts, texts = zip(
            *(
                (row_idx, start, text[start : start + chunk_chars + overlap_chars])
                for row_idx, text in enumerate(batch["text"].to_pylist())
                for start in range(0, len(text), chunk_chars)
            )
        )
        doc_keys = batch.select(["key", "digest"]).take(list(row_indices))
        yield doc_keys.append_column("start", pa.array(starts)).append_column(
            "text", pa.array(texts)
        )


def _stitch_and_encode(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode_pieces = PieceEncoder(vocabulary)
    col_names = ("digest", "turn", "copies", "start", "text", "ends")
    chunks = (
        chunk
        for batch in slice_batches(batches)
        for chunk in zip(
            batch["key"], *(batch[name].to_numpy(False) for name in col_names)
        )
    )
    keys, encoded, num_buffered_ids = [], [], 0
    for (key, *_, copies), doc_chunks in groupby(chunks, itemgetter(0, 1, 2, 3)):
        sorted_chunks = (
            (int(start), text, ends.tolist()) for *_, start, text, ends in doc_chunks
        )
        ids = np.concatenate(
            [
                encode_pieces([pieces]).values
                for pieces in stitch_chunks(sorted_chunks, vocabulary.split)
            ]
        )
        for _ in range(copies):
            keys.append(key)
            encoded.append(ids)
            if (num_buffered_ids := num_buffered_ids + len(ids)) >= _IDS_PER_BATCH:
                yield _build_encoded_batch(keys, encoded)
                keys, encoded, num_buffered_ids = [], [], 0
    if keys:
        yield _build_encoded_batch(keys, encoded)


def _build_encoded_batch(
    keys: list[pa.Scalar], encoded: list[np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pa.array(keys, keys[0].type),
            "token_ids": pa.array(encoded, pa.list_(pa.int32())),
        }
    )
