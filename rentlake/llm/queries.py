"""Corpus jobs over a directory of tables. Each job applies one operator to a full table."""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import (
    encoding,
    language,
    minhash,
    nn_descent,
    packing,
    quality_rules,
    url_filter,
    warc,
)
from rentlake.llm.quality_classifier import fit_network, with_quality
from rentlake.llm.sampling import assign_fold
from rentlake.llm.tables import read_table
from rentlake.llm.token_counts import with_token_counts
from rentlake.llm.vocabulary import read_ranks, read_tokenizer, get_tokenizer_path
from rentlake.operators.tasks import ensure_min_parallelism, register_pickle_by_value
from rentlake.storage.scratch import materialize, new_folder

register_pickle_by_value(__name__)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT, END_ID = 1024, 0

URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "org", "/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com", "/de/"),
)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    return encoding.decode(
        encoding.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256_of_ids().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    verdicts = quality_rules.apply_rules(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(
        *base_cols,
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "false_rejection_bound"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents when fitting the dictionaries."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", assign_fold("doc_id", 3) == 1
    )
    predictions = language.with_language(
        docs, language.fit_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return payload metadata, resolving revisit records."""
    archive_dir = new_folder(spark, "archive")
    records = warc.read_records(
        warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    records = materialize(
        records.withColumn("size", F.length("payload").cast("bigint")).drop(
            "payload", "url"
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        "size",
    )
    revisits = records.filter("record_type = 'revisit'").drop("size")
    resolved = revisits.join(materialize(originals.distinct()), "refers_to", "left")
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        F.col("size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
    )


def classify_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[url_filter.Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on the `labelled` URLs."""
    verdicts = url_filter.with_verdicts(
        pages, url_filter.fit_url_model(labelled), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the token limit."""
    counts = with_token_counts(
        _read_documents(spark, data_dir),
        read_tokenizer(get_tokenizer_path(TRAINING_TOKENIZER)),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return minhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), minhash.SimilarityConfig(percent=85)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(_read_documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine threshold of 0.93."""
    return nn_descent.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels when training the network."""
    docs = _read_documents(spark, data_dir)
    is_holdout = assign_fold("doc_id", 5) == 0
    network = fit_network(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return with_quality(docs, network).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece a sequence position. Pieces carry a checksum to avoid shuffling their token ids."""
    pieces = packing.split_into_pieces(
        docs, read_tokenizer(get_tokenizer_path(TRAINING_TOKENIZER)), END_ID
    )
    return packing.pack_pieces(pieces.drop("token_ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def _sha256_of_ids() -> Column:
    """Return the SHA-256 digest of `token_ids` encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.astype("<u4")).hexdigest()
                for ids in id_lists.to_numpy(False)
            ]
        )

    return hash_token_ids("token_ids")
