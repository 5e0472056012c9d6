"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    edge_case_rows,
    create_documents_df,
    rows_with_invalid_ids,
    with_conflicting_columns,
)
from tests.odd_tables import create_df
from tillwind.llm.piece_lattice import Vocabulary
from tillwind.llm.piece_sampling import decode_pieces, sample_segmentations
from tillwind.llm.queries import PIECE_MODEL


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary.load(model_file)


def all_segmentations(vocabulary, text, alpha):
    """Return the probability of each segmentation of `text`. Every character must have a piece in the vocabulary."""
    surfaces = enumerate(vocabulary.surfaces.to_pylist())
    piece_ids = {
        surface: piece_id
        for piece_id, surface in surfaces
        if piece_id not in range(vocabulary.byte_pieces.max() + 1)
    }

    def segment(suffix):
        prefixes = [
            suffix[:length]
            for length in range(1, len(suffix) + 1)
            if suffix[:length] in piece_ids
        ]
        return (
            [
                (piece_ids[prefix], *tail)
                for prefix in prefixes
                for tail in segment(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: np.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in segment(f" {text}".encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_returns_each_segmentation_once_when_sample_size_exceeds_total(
    spark, vocabulary
):
    texts = ["a", "the", "né 1", "to  be"]
    sampled = sample_segmentations(
        create_documents_df(spark, list(enumerate(texts))), vocabulary, samples=40
    )
    for doc_id, samples, round_trip in rows(sampled):
        expected = all_segmentations(vocabulary, texts[doc_id], 1.0)
        assert len(samples) == len(expected) < 40 and round_trip
        assert {
            tuple(sample["ids"]): np.exp(sample["log_prob"]) for sample in samples
        } == pytest.approx(expected)
        assert all(sample["log_inclusion"] == 0 for sample in samples)


def test_distribution_matches_sampling_without_replacement(spark, vocabulary):
    text, alpha, trials = "other one", 0.15, 20_000
    expected = all_segmentations(vocabulary, text, alpha)
    docs = spark.range(trials).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
    trial_samples = (
        sample_segmentations(docs, vocabulary, samples=3, alpha=alpha)
        .toArrow()["samples"]
        .to_pylist()
    )

    first_probs = np.array(list(expected.values()))
    pair_probs = np.outer(first_probs / (1 - first_probs), first_probs) * (
        1 - np.eye(len(first_probs))
    )
    pair_weights = pair_probs / (1 - np.add.outer(first_probs, first_probs))
    third_probs = first_probs * (
        pair_weights.sum() - pair_weights.sum(axis=0) - pair_weights.sum(axis=1)
    )
    for draw_index, probs in enumerate(
        [first_probs, pair_probs.sum(axis=0), third_probs]
    ):
        counts = Counter(tuple(samples[draw_index]["ids"]) for samples in trial_samples)
        observed = np.array([counts[ids] for ids in expected])
        assert observed.sum() == trials
        assert (
            np.abs(observed - trials * probs) < 4.5 * np.sqrt(trials * probs) + 2
        ).all()

    # Weighting each sample by its probability divided by its inclusion probability gives an unbiased estimator.
    estimate = sum(
        np.exp(s["log_prob"] - s["log_inclusion"]) * len(s["ids"])
        for samples in trial_samples
        for s in samples
    )
    assert estimate / trials == pytest.approx(
        sum(prob * len(ids) for ids, prob in expected.items()), rel=0.02
    )


def test_edge_case_texts_round_trip_through_both_decoders(
    spark, vocabulary, model_file
):
    texts = {doc_id: text or "" for doc_id, text, _ in edge_case_rows()}
    texts |= {
        500: "a" * 3000,
        501: " " * 500,
        502: "<s>漢字ᚠ",
        503: "a" * 300_000,
        504: "ан" * 5000,
    }
    sampled = sample_segmentations(
        create_documents_df(spark, list(texts.items())), vocabulary, samples=3
    )
    samples = sampled.filter("round_trip").selectExpr(
        "doc_id", "explode(samples.ids) AS ids"
    )
    actual = rows(
        samples.withColumn("decoded", decode_pieces(F.col("ids"), vocabulary))
    )
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert all(
        decoded == texts[doc_id] == model.decode(ids) for doc_id, ids, decoded in actual
    )
    assert len({(doc_id, tuple(ids)) for doc_id, ids, _ in actual}) == len(actual)
    counts = Counter(doc_id for doc_id, _, _ in actual)
    for doc_id, text in texts.items():
        assert counts[doc_id] in ([3] if len(text) > 8 else [1, 2, 3] if text else [1])


def test_samples_depend_on_row_and_seed_but_not_partitioning(spark, vocabulary):
    docs = with_conflicting_columns(create_documents_df(spark, rows_with_invalid_ids()))
    baseline = rows(sample_segmentations(docs.coalesce(1), vocabulary))
    assert len(baseline) == len(rows_with_invalid_ids())
    assert rows(sample_segmentations(docs.repartition(7), vocabulary)) == baseline
    assert rows(sample_segmentations(docs, vocabulary, seed=1)) != baseline


def test_decodes_externally_generated_ids(spark, vocabulary, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    input_rows = [
        (1, model.encode(" Hi  there\n", add_bos=True, add_eos=True)),
        (2, None),
        (3, []),
        (4, [3 + 0xC3, None]),
    ]
    decoded = create_df(spark, input_rows, "n int, ids array<int>").select(
        "n", decode_pieces(F.col("ids"), vocabulary)
    )
    assert_same_rows(rows(decoded), [(1, " Hi  there\n"), (2, None), (3, ""), (4, "�")])
