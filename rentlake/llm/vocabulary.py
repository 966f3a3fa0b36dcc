"""Byte-level BPE vocabularies: loading, pre-tokenization and byte pair merging."""

import base64
import json
import os
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain
from pathlib import Path
from typing import Any

import regex
import tiktoken

from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is shipped to every task, so larger files are rejected.
MAX_FILE_BYTES = 64 << 20

MERGED_SENTINEL = -1

Splitter = Callable[[str], list[str]]

# `SPLIT_PATTERN` always starts a pre-token at a space followed by a non-whitespace character.
_BEFORE_WORD = re.compile(r" (?=\S)")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Build a pre-tokenizer. The pattern must match every character and contain no lookbehind or capturing groups."""
    find_all = partial(regex.compile(pattern).findall, concurrent=False)
    unsupported_chars = _get_unsupported_characters()

    def split(text: str) -> list[str]:
        if text.isascii() or unsupported_chars.isdisjoint(text):
            return find_all(text)
        masked_text = "".join(
            "\uffff" if character in unsupported_chars else character
            for character in text
        )
        return split_at_boundaries(
            text, list(accumulate(map(len, find_all(masked_text)), initial=0))
        )

    return split


def split_at_boundaries(text: str, boundaries: list[int]) -> list[str]:
    """Return the substrings between consecutive boundary offsets."""
    return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]


@cache
def _get_unsupported_characters() -> frozenset[str]:
    """Return the letters and digits matched by `regex` but missing from tokenizer libraries' older Unicode tables."""
    letter_or_digit = r"[\p{L}\p{N}]"
    alphanumerics = "".join(
        regex.findall(
            f"{letter_or_digit}+", "".join(map(chr, range(sys.maxunicode + 1)))
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=letter_or_digit, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alphanumerics) - frozenset(
        probe.decode(probe.encode_ordinary(alphanumerics))
    )


@dataclass(frozen=True)
class Vocabulary:
    """The token ids and merge ranks of a byte-level BPE tokenizer."""

    ids: dict[bytes, int]
    ranks: dict[tuple[int, int], int]
    id_by_rank: list[int] | range
    special: dict[str, int]
    split: Splitter

    def byte_ids(self) -> list[int]:
        """Return the token id of each of the 256 byte values."""
        return [self.ids[bytes([byte])] for byte in range(256)]

    def around_special(self, text: str) -> list[str]:
        """Split text on special tokens, keeping them at odd indices. The longest match takes precedence."""
        if not any(token in text for token in self.special):
            return [text]
        return re.split(
            f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})",
            text,
        )

    def merge(self, symbols: list[int]) -> int:
        """Merge adjacent symbols in place, lowest rank first and leftmost on ties, and return the number of merges.

        Uses a linked list of symbols and a min-heap of candidate pairs, so a pre-token of n bytes takes O(n log n).
        The right symbol of each merge is set to `MERGED_SENTINEL`; one appended sentinel terminates both list ends.
        """
        get_rank = self.ranks.get
        id_by_rank = self.id_by_rank
        n_merges = 0
        heap = [
            (rank, left)
            for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        symbols.append(MERGED_SENTINEL)
        prev_links = list(range(-1, len(symbols)))
        next_links = list(range(1, len(symbols)))
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged_id = id_by_rank[rank]
            prev_idx = prev_links[left]
            next_idx = next_links[right]
            symbols[left], symbols[right] = merged_id, MERGED_SENTINEL
            next_links[left], prev_links[next_idx] = next_idx, left
            n_merges += 1
            if (rank := get_rank((symbols[prev_idx], merged_id))) is not None:
                heappush(heap, (rank, prev_idx))
            if (rank := get_rank((merged_id, symbols[next_idx]))) is not None:
                heappush(heap, (rank, left))
        return n_merges


def read_ranks(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a .tiktoken file, where a token's id is its rank and any pair that concatenates to a token can merge."""
    lines = (
        line.rpartition(b" ") for line in _read_file_bytes(path).splitlines() if line
    )
    ids = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    ranks = {
        (ids[token[:split_idx]], ids[token[split_idx:]]): rank
        for token, rank in ids.items()
        for split_idx in range(1, len(token))
        if token[:split_idx] in ids and token[split_idx:] in ids
    }
    return Vocabulary(
        ids, ranks, range(max(ids.values()) + 1), {}, make_splitter(pattern)
    )


def read_tokenizer(path: str) -> Vocabulary:
    """Read a plain byte-level BPE tokenizer.json. Raise ValueError for any other tokenizer configuration."""
    config = json.loads(_read_file_bytes(path))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"]
    char_to_byte = _build_char_to_byte_map()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    return Vocabulary(
        {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in vocab.items()
            if token not in special_tokens
        },
        {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        [vocab[left + right] for left, right in merges],
        special_tokens,
        make_splitter(),
    )


class BoundedCache(dict):
    """A dict that memoizes a function of strings, caching only short keys and a bounded number of entries."""

    _MOST_ENTRIES, _LONGEST_KEY = 300_000, 32

    def __init__(self, function: Callable[[str], Any]):
        super().__init__()
        self._function = function

    def __missing__(self, key: str) -> Any:
        result = self._function(key)
        if len(key) <= self._LONGEST_KEY and len(self) < self._MOST_ENTRIES:
            self[key] = result
        return result


def word_by_word(function: Callable[[str], Any]) -> Callable[[str], Iterator]:
    """Wrap a tokenizing function to run on each word of a text, including its leading space, with cached results.

    `SPLIT_PATTERN` pre-tokens never span two such words, so the per-word results combine to match the full text's.
    """
    word_cache = BoundedCache(lambda word: function(f" {word}"))

    def apply_per_word(text: str) -> Iterator:
        first, *rest = _BEFORE_WORD.split(text)
        return chain([function(first)], map(word_cache.__getitem__, rest))

    return apply_per_word


def _read_file_bytes(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map tokenizer.json characters to byte values.

    Printable Latin-1 bytes other than space represent themselves; the rest use consecutive code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + idx): byte for idx, byte in enumerate(non_printable)
    }
