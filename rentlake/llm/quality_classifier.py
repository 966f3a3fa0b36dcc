"""Document quality scoring with a byte-level convolutional network."""

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.byte_network import Network, train
from rentlake.llm.columns import map_column, text_or_empty
from rentlake.llm.sampling import count_by_class, downsample_classes
from rentlake.storage.scratch import materialize

THRESHOLD = 0.3


def fit_network(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 3000,
    bytes_per_label: int = 12 << 20,
    bytes_per_example: int = 256 << 10,
    steps: int = 500,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Network:
    """Train the classifier on documents whose key is labelled good (1) or bad (0) in `labels`.

    Training uses full texts sampled by key hash, limited per class to `examples_per_label` examples and
    `bytes_per_label` bytes in total. The output bias is then adjusted to the class prior of all labelled
    documents, so scores can be read as probabilities. Texts larger than `bytes_per_example` are excluded from
    training to bound time and memory per step; they are still scored in full.

    Null keys and other label values are ignored, duplicate labels count once, and null text is treated as empty.
    If a class has no examples, every text scores the smoothed positive rate, or 0.5 if there are no labels.
    """
    texts = docs.select(
        F.col(key).alias("key"), text_or_empty(text).cast("binary").alias("text")
    )
    valid_labels = labels.filter(F.col(label).isin(0, 1))
    doc_labels = valid_labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("mark")
    )
    doc_labels = materialize(doc_labels.distinct().join(texts, "key", "left_semi"))
    counts = count_by_class(doc_labels, "mark", 2)
    # The limit is well above the downsampled row count and guarantees a bound on the broadcast size.
    sampled_labels = downsample_classes(
        doc_labels, "mark", counts, "key", examples_per_label
    ).limit(8 * examples_per_label + 400)
    eligible = texts.filter(F.length("text") <= min(bytes_per_example, bytes_per_label))
    sample = materialize(eligible.join(F.broadcast(sampled_labels), "key").distinct())

    def collect_examples(class_label: int) -> list[bytes]:
        class_sample = sample.filter(F.col("mark") == class_label).select(
            F.xxhash64("text", "key").alias("lot"), "text"
        )
        lengths = (
            class_sample.select("lot", F.length("text"))
            .orderBy("lot")
            .take(examples_per_label)
        )
        within_budget = lengths[
            : bisect_right(
                list(accumulate(length for _, length in lengths)), bytes_per_label
            )
        ]
        selected_rows = (
            class_sample.filter(F.col("lot") <= within_budget[-1].lot).collect()
            if within_budget
            else []
        )
        return [bytes(row.text) for row in sorted(selected_rows)]

    network = train(collect_examples(0), collect_examples(1), steps, seed)
    return network._replace(
        output_bias=network.output_bias
        + math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    )


def with_quality(
    docs: DataFrame, network: Network, threshold: float = THRESHOLD, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a text is good, and `predicted`: 1 if `score` >= `threshold`, else 0.

    Scoring uses only the text, without truncation, and needs no shuffle. Null text is treated as empty.
    All rows are kept, and existing `score` and `predicted` columns are replaced.
    """
    score = map_column(
        text_or_empty(text).cast("binary"), "double", lambda: network.probabilities
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
