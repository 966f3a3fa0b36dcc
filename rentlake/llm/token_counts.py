"""Token counting without materializing token ids."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.columns import map_column, text_or_empty
from rentlake.llm.vocabulary import BoundedCache, Vocabulary, word_by_word
from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` for each text, in a single pass without a shuffle.

    A pre-token's count is its byte length minus the number of merges applied by `Vocabulary.merge`, so a text's
    full list of token ids is never built. Each special token in the vocabulary counts as one token.

    Null and empty texts count as 0, and long texts are not truncated. Pairs of equal rank merge leftmost first.
    All rows are preserved, including duplicates, and existing `n_bytes` and `n_tokens` columns are replaced.
    """
    non_null_text = text_or_empty(text)
    n_tokens = map_column(
        non_null_text, "bigint", partial(_make_token_counter, vocabulary)
    )
    return docs.withColumns(
        {"n_bytes": F.octet_length(non_null_text).cast("bigint"), "n_tokens": n_tokens}
    )


def _make_token_counter(vocabulary: Vocabulary) -> Callable[[list[str]], list[int]]:
    byte_ids = vocabulary.byte_ids()

    def count_bpe_tokens(pretoken: str) -> int:
        data = pretoken.encode()
        return len(data) - vocabulary.merge([byte_ids[byte] for byte in data])

    cached_count = BoundedCache(count_bpe_tokens).__getitem__
    count_per_word = word_by_word(
        lambda word: sum(map(cached_count, vocabulary.split(word)))
    )

    def count_text_tokens(text: str) -> int:
        parts = vocabulary.around_special(text)
        return len(parts) // 2 + sum(sum(count_per_word(part)) for part in parts[::2])

    return lambda texts: list(map(count_text_tokens, texts))
