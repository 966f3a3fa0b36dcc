"""Vectorised BPE merging: each step applies the next merge to every pre-token in a batch."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa

from rentlake.llm.vocabulary import MERGED_SENTINEL, Vocabulary
from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Each merge step scans the whole pre-token, so longer ones use the heap-based `Vocabulary.merge` instead.
_MAX_PIECE_LENGTH = 48
# Sentinel ranks: the pair has no merge rule, or the symbol is the last in its pre-token.
_NO_MERGE, _LAST = 2**31 - 2, 2**31 - 1


class PieceEncoder:
    """Encodes lists of pre-tokens as lists of token ids. Pre-tokens already in the vocabulary skip merging."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._byte_ids = np.array(vocabulary.byte_ids())
        self._id_by_rank = np.array(vocabulary.id_by_rank)
        pairs = np.fromiter(
            (left << 32 | right for left, right in vocabulary.ranks), np.int64
        )
        order = pairs.argsort()
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(
            np.fromiter(vocabulary.ranks.values(), np.int64)[order], _NO_MERGE
        )
        self._byte_ranks = self._rank_of(self._byte_ids[:, None], self._byte_ids)

    def __call__(self, texts: Sequence[list[str]]) -> pa.ListArray:
        pieces = pa.array(texts, pa.list_(pa.binary()))
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_distinct(
            dict_encoded.dictionary.to_numpy(False).tolist()
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def _encode_distinct(self, pieces: list[bytes]) -> pa.ListArray:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64)
        bounds = np.append(0, lengths.cumsum())
        symbols = self._byte_ids[data]

        token_ids = np.fromiter(
            map(self._vocabulary.ids.get, pieces, repeat(MERGED_SENTINEL)), np.int64
        )
        is_token = token_ids != MERGED_SENTINEL
        symbols[np.repeat(is_token, lengths)] = MERGED_SENTINEL
        symbols[bounds[:-1][is_token]] = token_ids[is_token]

        is_short = lengths <= _MAX_PIECE_LENGTH
        for piece_idx in np.flatnonzero(~is_token & ~is_short):
            piece_symbols = symbols[bounds[piece_idx] : bounds[piece_idx + 1]]
            self._vocabulary.merge(merged := piece_symbols.tolist())
            piece_symbols[:] = merged[:-1]

        positions = np.flatnonzero(np.repeat(~is_token & is_short, lengths))
        ranks = self._byte_ranks[data[positions], data.take(positions + 1, mode="clip")]
        self._merge_in_steps(symbols, positions, ranks, lengths[~is_token & is_short])

        keep_mask = symbols != MERGED_SENTINEL
        offsets = np.append(0, keep_mask.cumsum())[bounds]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), symbols[keep_mask].astype(np.int32)
        )

    def _merge_in_steps(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        ranks: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge in place. `positions` indexes the symbols of unfinished pre-tokens; `ranks` covers the pairs starting there."""
        ranks[lengths.cumsum() - 1] = _LAST
        while len(lengths):
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), lengths.cumsum() - lengths
            )
            can_merge = best_pairs >> 32 < _NO_MERGE
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self._id_by_rank[ranks[merge_idx]],
                MERGED_SENTINEL,
            )

            with_next = merge_idx[ranks[merge_idx + 1] != _LAST]
            with_prev = merge_idx[ranks[merge_idx - 1] != _LAST]
            ranks[merge_idx] = _LAST
            ranks[with_next] = self._rank_of(
                symbols[positions[with_next]], symbols[positions[with_next + 2]]
            )
            ranks[with_prev - 1] = self._rank_of(
                symbols[positions[with_prev - 1]], symbols[positions[with_prev]]
            )

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)
