"""Training corpus pipeline: language identification, quality filtering, near-deduplication and sequence packing.

Each stage consumes the previous stage's output. Results are materialized to shared storage and read back,
so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.language import fit_dictionaries, with_language
from rentlake.llm.minhash import drop_near_duplicates
from rentlake.llm.quality_classifier import fit_network, with_quality
from rentlake.llm.queries import build_packing_plan
from rentlake.llm.sampling import assign_fold
from rentlake.llm.tables import read_table
from rentlake.operators.tasks import ensure_min_parallelism
from rentlake.storage.scratch import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be identified, or whose text is null or contains no letters.

    Dictionaries are fitted on the documents' `lang` labels, with a third held out for evaluation. If no
    training document is labelled, the result is empty. A null `lang` alone does not exclude a document.
    Duplicate rows are kept or dropped together, and all columns pass through unchanged.
    """
    dictionaries = fit_dictionaries(docs.filter(assign_fold("doc_id", 3) != 1))
    return (
        with_language(_pack_row_with_text(docs), dictionaries)
        .filter("NOT rejected")
        .select("row.*")
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality classifier's threshold.

    The classifier is trained on the `labels` table, with a fifth held out for evaluation. Without labels,
    all documents are kept. Null text is scored as an empty string, duplicate rows are kept or dropped
    together, and all columns pass through unchanged.
    """
    network = fit_network(
        docs, read_table(spark, sf_dir, "labels").filter(assign_fold("doc_id", 5) != 0)
    )
    return (
        with_quality(_pack_row_with_text(docs), network)
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near duplicates.

    Documents are clustered transitively when their five-word shingle similarity is at least 0.8. Duplicate
    rows collapse to one. Documents with no words or no id are always kept, and all columns pass through.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, splitting any that are too long.

    Null or empty text takes one token, duplicate rows are each packed, and extra columns are ignored.
    """
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified),
    ("quality_classifier", keep_good),
    ("near_dedup", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = ensure_min_parallelism(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct alongside its text, so operators can't overwrite input columns."""
    return docs.select(F.struct("*").alias("row"), "text")
