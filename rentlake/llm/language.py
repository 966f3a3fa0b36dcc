"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cache, partial

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.columns import map_column, text_or_empty, with_struct_fields
from rentlake.llm.sampling import count_by_class, sample_per_class
from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
DICTIONARY_BYTES = 65_536

# Compress in blocks, or a long text would mostly match its own content rather than the dictionary.
_BLOCK_BYTES = 1024
# Zstandard stores a block raw unless compression saves enough bytes, so short texts would tie in all languages.
# This padding always compresses, and costs the same with every dictionary.
_FILLER = bytes(32)
_QUICK_LEVEL = 5
_THOROUGH_LEVEL = 11
_CLOSE_MARGIN = 0.03
_NON_LETTERS_AS_SPACES = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)


def fit_dictionaries(
    labelled: DataFrame,
    dictionary_bytes: int = DICTIONARY_BYTES,
    examples: int = 512,
    max_languages: int = 512,
    text: str = "text",
    language: str = "lang",
) -> dict[str, bytes]:
    """Build a Zstandard raw-content dictionary per language, ordered by descending count of distinct texts.

    Each dictionary concatenates equal-length excerpts from at most `examples` texts, sampled by hash, and is
    capped at `dictionary_bytes`. Exceeding `max_languages` raises an error, which bounds the data sent to
    tasks. Rows with no language or no letters are ignored. Texts are deduplicated so that duplicates cannot
    dominate the sample, and duplicate excerpts are used only once.
    """
    df = labelled.select(
        F.col(language).cast("string").alias("language"),
        text_or_empty(text).alias("text"),
    )
    df = df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "digest", F.xxhash64("text")
    )
    counts = count_by_class(df.drop("text").distinct(), "language", max_languages)
    length = F.ceil(
        dictionary_bytes / F.count("*").over(Window.partitionBy("language"))
    ).cast("int")
    # Take the excerpt from the middle of the text, which is less likely to be boilerplate.
    start = F.greatest((F.length("text") - length) / 2, F.lit(0)).cast("int") + 1
    # Spark pushes the sampling filter below the distinct, so only sampled texts are shuffled.
    sample = sample_per_class(df.distinct(), "language", counts, "digest", examples)
    excerpts = defaultdict(dict)
    for lang, _, excerpt in sorted(
        sample.select("language", "draw", F.substring("text", start, length)).collect()
    ):
        excerpts[lang][_normalize_text(excerpt)] = None
    sorted_languages = sorted(excerpts, key=lambda lang: (-counts[lang], lang))
    return {
        lang: b"".join(excerpts[lang])[:dictionary_bytes] for lang in sorted_languages
    }


def with_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` by classifying each full text independently, without a shuffle.

    The lowercased words are compressed with every dictionary, and the smallest output determines the language.
    `score` is the margin from 0 to 1: the fraction of bytes saved relative to the second-best language or, with
    only one language, to compression without a dictionary. Close results are recomputed at a higher
    compression level. A text is `rejected` if its final margin is below `min_margin`.

    Ties resolve to the earlier dictionary, with score 0. Texts that are null or have no letters are labelled
    `und` with score 0 and rejected, as are all texts if `dictionaries` is empty. All rows are preserved, and
    existing columns with these three names are replaced.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs,
        map_column(
            text_or_empty(text),
            schema,
            partial(_make_classifier, dictionaries, min_margin),
        ),
    )


def _normalize_text(text: str) -> bytes:
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_AS_SPACES).split(), b""]
    )


def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """Build a compressor with language-independent parameters and a minimal frame header, to avoid diluting the margin."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_BLOCK_BYTES,
        dict_size=DICTIONARY_BYTES,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _make_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[list[str]], list[tuple]]:
    languages = list(dictionaries)
    contents = (
        [*dictionaries.values(), b""] if len(languages) == 1 else dictionaries.values()
    )
    get_compressors = cache(
        lambda level: [_compressor(content, level) for content in contents]
    )

    def predict_language(blocks: list[bytes], level: int) -> tuple[str, float]:
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in get_compressors(level)
        ]
        best_idx = min(range(len(languages)), key=sizes.__getitem__)
        return languages[best_idx], max(1 - sizes.pop(best_idx) / min(sizes), 0.0)

    def classify(text: str) -> tuple[str, float, bool]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        normalized = _normalize_text(text)
        blocks = [
            normalized[start : start + _BLOCK_BYTES]
            for start in range(0, len(normalized), _BLOCK_BYTES)
        ]
        blocks[-1] += _FILLER
        language, margin = predict_language(blocks, _QUICK_LEVEL)
        if margin < _CLOSE_MARGIN:
            language, margin = predict_language(blocks, _THOROUGH_LEVEL)
        return language, margin, margin < min_margin

    return lambda texts: list(map(classify, texts))
