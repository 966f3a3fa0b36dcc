"""Word n-grams. Words are byte sequences delimited by ASCII whitespace, as returned by `bytes.split`."""

from collections.abc import Iterator, Sequence

from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def windows(words: Sequence[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Return every sliding window (n-gram) of `size` consecutive words, in order."""
    return zip(*(words[offset:] for offset in range(size)))
