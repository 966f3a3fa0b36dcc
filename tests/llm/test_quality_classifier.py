"""Tests for the byte-level quality classifier: gradients, chunk coverage and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import quality_classifier, queries
from rentlake.llm.byte_network import (
    CHUNK_BYTES,
    MAX_REPEAT_DISTANCE,
    WIDTH,
    Network,
    chunk_texts,
    encode_symbols,
    train,
)
from rentlake.llm.quality_classifier import fit_network, with_quality
from rentlake.llm.tables import SCHEMAS
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    make_noisy_text,
    make_prose,
    read_column_by_key,
    write_corpus,
)

TEXTS = [make_prose(n, 60) if n % 2 else make_noisy_text(n, 60) for n in range(60)]
LABELS = [(n, n % 2) for n in range(60)]


@pytest.fixture
def examples(monkeypatch):
    """Stub out `train` and capture the negative and positive examples from its most recent call."""
    captured = []

    def fake_train(negatives, positives, *_):
        captured[:] = negatives, positives
        return Network.untrained(np.random.default_rng(0))

    monkeypatch.setattr(quality_classifier, "train", fake_train)
    return captured


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(rng.normal(0, 0.3, weights.shape) for weights in Network.untrained(rng))
    )
    texts = [b"", b"short", make_prose(1, 150).encode(), b"ab" * 400]
    labels = np.array([0.0, 1.0, 1.0, 0.0])

    def compute_loss(perturbed_network):
        return -np.log(
            np.abs(1 - labels - perturbed_network.probabilities(texts))
        ).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=0
        ), name


@pytest.mark.parametrize(
    "length", [CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 5000]
)
def test_chunks_cover_every_sliding_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks, counts = chunk_texts([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1]
    assert all(
        any(text[start : start + WIDTH] in chunk for chunk in text_chunks)
        for start in range(length)
    )


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"la la la",
        b"aaaaaa",
        make_prose(1, 30).encode(),
        bytes(range(MAX_REPEAT_DISTANCE + 1)) * 2,
    ],
)
def test_repeat_flags_match_naive_substring_search(text):
    def is_repeat(end):
        return (
            end > 4
            and text[end - 4 : end]
            in text[max(end - 4 - MAX_REPEAT_DISTANCE, 0) : end - 1]
        )

    [symbols] = encode_symbols(chunk_texts([text])[0]).tolist()
    assert symbols[: len(text)] == [
        value + 256 * is_repeat(end) for end, value in enumerate(text, 1)
    ]
    assert max(symbols[len(text) :]) < 256


def test_detects_repetition_of_unseen_words():
    def make_random_text(seed, repeats):
        letters = np.random.default_rng(seed).integers(
            ord("a"), ord("z") + 1, (60 // repeats, 9), np.uint8
        )
        return b" ".join(word.tobytes() for word in letters for _ in range(repeats))

    network = train(
        [make_random_text(n, 2) for n in range(30)],
        [make_random_text(n, 1) for n in range(30, 60)],
        steps=80,
        seed=0,
    )
    assert (
        network.probabilities([make_random_text(n, 2) for n in range(100, 120)]).max()
        < 0.3
    )
    assert (
        network.probabilities([make_random_text(n, 1) for n in range(120, 140)]).min()
        > 0.7
    )


def test_scoring_uses_full_text_and_handles_edge_cases(spark):
    labels_df = frame(
        spark,
        SCHEMAS["labels"],
        [*LABELS, *LABELS, (None, 1), (1, None), (2, 7), (999, 0)],
    )
    network = fit_network(make_documents_df(spark, TEXTS), labels_df, steps=80)
    texts = [
        make_prose(100, 60),
        make_noisy_text(101, 60),
        f"{make_prose(102, 2000)} {make_noisy_text(103, 100_000)}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts).withColumn("score", F.lit("replaced"))
    rows = with_quality(docs_df.union(docs_df), network).orderBy("doc_id").collect()
    assert [row.predicted for row in rows[:6]] == [1, 1, 0, 0, 0, 0]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert rows[6].score == pytest.approx(rows[8].score, abs=1e-5)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 0)], 0.25)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    network = fit_network(
        make_documents_df(spark, TEXTS), frame(spark, SCHEMAS["labels"], labels)
    )
    assert network.probabilities([b"", b"anything"]) == pytest.approx([score, score])


def test_training_sample_respects_example_and_byte_limits(spark, examples):
    docs_df = make_documents_df(spark, TEXTS)
    labels_df = frame(spark, SCHEMAS["labels"], LABELS)
    fit_network(docs_df, labels_df, examples_per_label=7)
    assert list(map(len, examples)) == [7, 7]
    fit_network(docs_df, labels_df, bytes_per_label=2000)
    assert all(1000 < sum(map(len, texts)) <= 2000 for texts in examples)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, examples):
    queries.quality_scores(
        spark, write_corpus(tmp_path, documents=enumerate(TEXTS), labels=LABELS)
    )
    training_texts = {
        text.encode() for n, text in enumerate(TEXTS) if zlib.crc32(str(n).encode()) % 5
    }
    assert {*examples[0], *examples[1]} == training_texts


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "labels", "quality")
    scores_df = queries.quality_scores(spark, sample_dir)
    rows = [
        row for row in scores_df.filter("held_out").collect() if row.doc_id in labels
    ]
    assert sum(row.predicted == labels[row.doc_id] for row in rows) >= 0.95 * len(rows)


def test_oversized_text_is_excluded_from_training_sample(spark, examples):
    fit_network(
        make_documents_df(spark, [*TEXTS, make_prose(1, 60_000)]),
        frame(spark, SCHEMAS["labels"], [*LABELS, (60, 1)]),
    )
    assert sorted(examples[1]) == sorted(text.encode() for text in TEXTS[1::2])
