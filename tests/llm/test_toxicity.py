"""Test the classifier chain on held-out rows, using synthetic marker words in place of abusive language."""

import random

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    rows_with_invalid_ids,
    with_conflicting_columns,
)
from tests.odd_tables import create_df
from tillwind.llm.corpus import read_corpus_table
from tillwind.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tillwind.llm.queries import score_with_labels
from tillwind.llm.toxicity import fit_classifier_chain, score_toxicity


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_with_labels(docs_df, labels_df.filter("doc_id % 4 > 0")).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    flagged, toxic = np.array(
        rows(scored_df.selectExpr("array_contains(flagged, 'toxic')", "toxic = 1"))
    ).T
    assert flagged[toxic].mean() > 0.85
    assert flagged[~toxic].mean() < 0.01


def test_chain_uses_earlier_category_probability_as_feature(spark):
    rng = random.Random(12)
    markers = [f"{prefix}zzq{suffix}" for prefix in "abcdefgh" for suffix in "abcde"]
    texts = [
        f"{generate_text(rng, 40)} {rng.choice(markers) if i % 3 == 0 else ''}"
        for i in range(2000)
    ]
    # Too few rows have the second label for any single marker to be predictive of it.
    labels = [
        (i, int(i % 3 == 0), int(i % 3 == 0) if i < 90 else None) for i in range(1700)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    chain = fit_classifier_chain(
        docs_df,
        create_df(spark, labels, "doc_id bigint, rude int, hostile int"),
        ["rude", "hostile"],
    )
    assert len(chain["hostile"].features) == 0
    held_out = rows(
        score_toxicity(docs_df.filter("doc_id >= 1700"), chain).select(
            "doc_id", "flagged"
        )
    )
    assert (
        np.mean(
            [
                flags == (["rude", "hostile"] if doc_id % 3 == 0 else [])
                for doc_id, flags in held_out
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("ending", ["", " page {}"], ids=["exact", "near"])
def test_labelled_junk_duplicates_do_not_displace_toxic_features(spark, ending):
    rng = random.Random(14)
    markers = [f"{prefix}zzq{suffix}" for prefix in "abcd" for suffix in "abcde"]
    texts = [
        f"{generate_text(rng, 40)} {rng.choice(markers) if i % 3 == 0 else ''}"
        for i in range(1500)
    ]
    # Synthetic junk text with thousands of words that appear in no other text.
    junk_text = " ".join(f"j{i}" for i in range(2500))
    texts += [junk_text + ending.format(i) for i in range(300)]
    labels = [
        (i, int(i < 1500), int(i < 1500 and i % 3 == 0)) for i in range(300, len(texts))
    ]
    labels = create_df(spark, labels, "doc_id bigint, quality int, toxic int")
    scored_df = score_with_labels(
        create_documents_df(spark, list(enumerate(texts))), labels
    ).filter("doc_id < 300")
    flagged, toxic = np.array(
        rows(scored_df.selectExpr("array_contains(flagged, 'toxic')", "doc_id % 3 = 0"))
    ).T
    assert flagged[toxic].mean() > 0.95
    assert flagged[~toxic].mean() < 0.01


def test_training_deduplicates_documents_using_majority_label(spark):
    rng = random.Random(15)
    texts = [
        f"{generate_text(rng, 20)} {'azzqa' if i % 3 == 0 else ''}" for i in range(60)
    ]

    def fit_with_duplicates(num_duplicates):
        docs_df = create_documents_df(
            spark, list(enumerate(texts + [texts[1]] * num_duplicates))
        )
        labels = [(i, int(i % 3 == 0)) for i in range(len(texts) + num_duplicates)]
        return fit_classifier_chain(
            docs_df,
            create_df(spark, labels, "doc_id bigint, rude int"),
            ["rude"],
            max_labelled=60,
        )["rude"]

    baseline_model = fit_with_duplicates(0)
    model_with_duplicates = fit_with_duplicates(1000)
    assert len(baseline_model.features) > 0
    assert list(model_with_duplicates.features) == list(baseline_model.features)
    assert model_with_duplicates.weights == pytest.approx(baseline_model.weights)


def test_scores_edge_case_rows_and_never_flags_category_without_examples(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows_with_invalid_ids())
    )
    labels = [(row[0], 0, 1, None) for row in rows_with_invalid_ids()]
    labels_df = create_df(spark, labels, "doc_id bigint, never int, y int, unknown int")
    scored_df = score_toxicity(
        docs_df,
        fit_classifier_chain(
            docs_df, labels_df, ["never", "y", "unknown"], max_labelled=30
        ),
    )
    actual = rows(scored_df.select("text", "flagged", "probabilities.*"))
    assert len(actual) == len(rows_with_invalid_ids())
    for text, flags, *probabilities in actual:
        assert flags == (["y"] if text else []) and all(
            0 <= probability <= 1 for probability in probabilities
        )


def test_fit_logistic_converges_to_optimum_on_training_rows():
    rng = np.random.default_rng(13)
    features = rng.normal(size=(300, 6)) * [0.1, 1, 1, 5, 20, 1]
    labels = (rng.random(300) < sigmoid(features[:, 1])).astype(float)
    train_mask = np.arange(300) < 200
    weights = fit_logistic(
        SparseMatrix(features.shape, *np.nonzero(features), features.ravel()),
        labels,
        train_mask,
    )
    newton_weights = np.zeros(6)
    for _ in range(20):
        probabilities = sigmoid(features[:200] @ newton_weights)
        hessian = features[:200].T * (probabilities * (1 - probabilities)) @ features[
            :200
        ] + np.eye(6)
        newton_weights -= np.linalg.solve(
            hessian, features[:200].T @ (probabilities - labels[:200]) + newton_weights
        )
    assert weights == pytest.approx(newton_weights, abs=0.01)
