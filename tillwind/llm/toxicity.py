"""Toxicity scoring with a chain of linear classifiers (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in sequence, each by a logistic regression over the text features and the probabilities of
the preceding categories. Training uses out-of-fold probabilities, so later models weight them according to how well
they generalise to unseen texts. The out-of-fold probabilities are also used to tune each category's threshold.

Features are hashed words, word prefixes and symbol sequences, counted over the full text. Feature extraction and
selection run in Spark; only the selected features of a bounded sample of labelled texts are collected for fitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.arrays import (
    Batches,
    make_translation_table,
    hash_strings,
    split_batches,
    run_bounds,
    split_words,
    to_lists,
)
from tillwind.llm.corpus import pack_rows, unpack_rows
from tillwind.llm.expressions import null_to_empty
from tillwind.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tillwind.workspace import materialize_to_parquet

STEM_LENGTH = 5

_ONLY_WORDS = make_translation_table(
    lambda character: character.lower() if character.isalnum() else " "
)
_ONLY_SYMBOLS = (
    make_translation_table(lambda character: " " if character.isalnum() else character)[
        :128
    ]
    + b" " * 128
)

# Minimum G statistic for a feature to be collected to the driver and to be used by a model, respectively.
_PROMISING, _TELLING = 6.0, 12.0


class Features(NamedTuple):
    """Hashed feature values for `count` texts in sparse coordinate format, sorted by row."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category. Weights are ordered as `features`, preceding categories, intercept."""

    features: np.ndarray
    weights: np.ndarray
    threshold: float = 0.5

    def predict(self, texts: Features, earlier: Sequence[np.ndarray]) -> np.ndarray:
        return sigmoid(
            _build_design_matrix(texts, self.features, earlier).times(self.weights)
        )


ClassifierChain = dict[str, CategoryModel]
"""Mapping from category name to model, in prediction order."""


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = 20_000,
    num_folds: int = 5,
) -> ClassifierChain:
    """Train a classifier chain on labelled documents. `labels` has a `doc_id` and a 0/1 column per category.

    Duplicate texts count as one example. At most `max_labelled` distinct texts are sampled by hash, and each category
    uses every feature that is significant for it. Conflicting labels for an id resolve to positive, and the result
    applies to all texts with that id. Duplicates take the majority label across their ids, with ties resolving to
    positive. A text with only null labels is excluded from that category, and a category without positive examples
    flags nothing.
    """
    if num_folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    hashed_docs = docs.select(
        "doc_id", "text", F.xxhash64(null_to_empty()).alias("digest")
    )
    text_labels = materialize_to_parquet(
        _labels_by_text(hashed_docs, labels, categories), "labelled-texts"
    )
    # Pre-filter by hash so that tasks don't each send `max_labelled` digests to the task that applies the limit.
    normalised_hash = F.expr("digest / pow(2, 64) + 0.5")
    sample = (
        text_labels.where(
            normalised_hash * text_labels.count() <= 2 * max_labelled + 100
        )
        .orderBy("digest")
        .limit(max_labelled)
    )
    labelled_docs = hashed_docs.join(F.broadcast(sample), ["doc_id", "digest"])
    examples = materialize_to_parquet(
        labelled_docs.groupBy("digest", "y")
        .agg(F.min("text").alias("text"))
        .mapInArrow(
            _featurise,
            "digest bigint, y array<int>, found array<struct<feature: int, value: float>>",
        ),
        "labelled-features",
    )
    label_table = examples.select("digest", "y").toArrow().sort_by("digest")
    label_matrix = np.array(label_table["y"].to_pylist(), float).reshape(
        -1, len(categories)
    )
    entries = examples.select("digest", "y", F.inline("found"))
    selected_entries = entries.join(
        F.broadcast(_select_features(entries, label_matrix)), "feature"
    )
    feature_table = (
        selected_entries.drop("y")
        .toArrow()
        .sort_by([("digest", "ascending"), ("feature", "ascending")])
    )
    row_indices = np.searchsorted(
        label_table["digest"].to_numpy(), feature_table["digest"].to_numpy()
    )
    features = Features(
        len(label_matrix),
        row_indices,
        feature_table["feature"].to_numpy(),
        feature_table["value"].to_numpy(),
    )
    return dict(
        zip(
            categories,
            _fit_category_models(features, label_matrix, num_folds),
            strict=True,
        )
    )


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `probabilities` struct with one field per category and a `flagged` array of category names.

    Each row is scored independently on its full text. Null or empty texts get the baseline probabilities and are
    never flagged. Other columns are preserved unless they share a name with an output column. Empty input returns
    no rows.
    """
    fields = ", ".join(f"`{name}`: double" for name in chain)

    @F.arrow_udf(f"struct<{fields}>")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([_predict(chain, batch["text"]) for batch in batches])

    probabilities = F.col("probabilities")
    has_text = F.col("row.text") != ""
    flags = [
        F.when(has_text & (probabilities[name] >= model.threshold), name)
        for name, model in chain.items()
    ]
    scored_docs = pack_rows(docs, predict("text").alias("probabilities"))
    return unpack_rows(
        scored_docs,
        probabilities=probabilities,
        flagged=F.array_compact(F.array(*flags)),
    )


def extract_features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> Features:
    """Extract all hashed features, or only `selected_features`. Counts are normalised by sqrt of text length."""
    word_rows, word_codes, words = split_words(texts, _ONLY_WORDS)
    words = pc.utf8_lower(words)
    symbol_rows, symbol_codes, symbols = split_words(texts, _ONLY_SYMBOLS)
    keys = []
    for rows, codes, hashes in (
        (word_rows, word_codes, hash_strings(words)),
        (
            word_rows,
            word_codes,
            ~hash_strings(pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)),
        ),
        (symbol_rows, symbol_codes, hash_strings(symbols)),
    ):
        features = (hashes >> np.uint64(33)).astype(np.int64)
        selection = (
            slice(None)
            if selected_features is None
            else np.isin(features, selected_features)[codes]
        )
        keys.append(rows[selection] << 31 | features[codes[selection]])
    keys = np.sort(np.concatenate(keys))
    bounds = run_bounds(keys)
    row, feature = np.divmod(keys[bounds[:-1]], 2**31)
    scale = 10 / np.sqrt(np.bincount(word_rows, minlength=len(texts)) + 50)
    return Features(
        len(texts),
        row,
        feature.astype(np.int32),
        (np.diff(bounds) * scale[row]).astype(np.float32),
    )


def _labels_by_text(
    hashed_docs: DataFrame, labels: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return the labels `y` and a representative `doc_id` for each labelled `digest`, without shuffling the text."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*[F.max(labels[name].cast("int")) for name in categories]).alias("y")
    )
    labelled_digests = doc_labels.join(
        hashed_docs.select("doc_id", "digest").distinct(), "doc_id"
    )
    majority_labels = [
        F.expr(f"CAST(avg(y[{i}]) >= 0.5 AS int)") for i in range(len(categories))
    ]
    return labelled_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.array(*majority_labels).alias("y")
    )


def _featurise(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        features = extract_features(batch["text"])
        entries = pa.StructArray.from_arrays(
            [features.feature, features.value], ["feature", "value"]
        )
        feature_lists = to_lists(
            entries, np.searchsorted(features.row, np.arange(features.count + 1))
        )
        yield pa.record_batch(
            {"digest": batch["digest"], "y": batch["y"], "found": feature_lists}
        )


def _predict(chain: ClassifierChain, texts: pa.Array) -> pa.StructArray:
    features = extract_features(
        texts, np.concatenate([model.features for model in chain.values()])
    )
    probabilities = []
    for model in chain.values():
        probabilities.append(model.predict(features, probabilities))
    return pa.StructArray.from_arrays(probabilities, list(chain))


def _select_features(entries: DataFrame, label_matrix: np.ndarray) -> DataFrame:
    """Select features that are significantly overrepresented (G-test) in any category's positive examples."""
    g_statistics = []
    for i, category_labels in enumerate(label_matrix.T):
        base_rate = (np.nansum(category_labels) + 0.5) / (
            np.isfinite(category_labels).sum() + 1
        )
        positives = f"sum(y[{i}])"
        total = f"count(y[{i}])"
        g_statistics.append(
            F.expr(
                f"""IF({positives} > {total} * {base_rate}D, 2 * {positives} * ln({positives} / {total} / {base_rate}D)
                   + 2 * ({total} - {positives}) * coalesce(ln((1 - {positives} / {total}) / (1 - {base_rate}D)), 0), 0)"""
            )
        )
    feature_scores = entries.groupBy("feature").agg(
        F.array(*g_statistics).alias("evidence")
    )
    return feature_scores.where(
        F.exists("evidence", lambda score: score >= _PROMISING)
    ).select("feature")


def _fit_category_models(
    texts: Features, label_matrix: np.ndarray, num_folds: int
) -> list[CategoryModel]:
    fold_ids = np.random.default_rng(0).permutation(texts.count) % num_folds
    models, out_of_fold = [], []
    for labels in label_matrix.T:
        fit = partial(_fit_category_model, texts, out_of_fold, labels)
        has_label = np.isfinite(labels)
        probabilities = np.zeros(texts.count)
        for fold in range(num_folds):
            probabilities[fold_ids == fold] = fit(
                has_label & (fold_ids != fold)
            ).predict(texts, out_of_fold)[fold_ids == fold]
        models.append(
            replace(
                fit(has_label),
                threshold=_best_threshold(probabilities[has_label], labels[has_label]),
            )
        )
        out_of_fold.append(probabilities)
    return models


def _fit_category_model(
    texts: Features,
    earlier: Sequence[np.ndarray],
    answers: np.ndarray,
    training: np.ndarray,
) -> CategoryModel:
    """Fit on the `training` rows, with each feature scaled by its log odds ratio (Wang and Manning, 2012)."""
    in_training = training[texts.row]
    column, features = pd.factorize(texts.feature[in_training], sort=True)
    total = np.bincount(column)
    positives = np.bincount(column, answers[texts.row[in_training]])
    base_rate = (answers[training].sum() + 0.5) / (training.sum() + 1)
    log_odds_ratio = np.log(
        (positives + 2 * base_rate)
        / (total - positives + 2 * (1 - base_rate))
        * (1 - base_rate)
        / base_rate
    )
    outcomes = [
        (positives, total * base_rate),
        (total - positives, total * (1 - base_rate)),
    ]
    g_statistics = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in outcomes
    )
    is_selected = (g_statistics >= _TELLING) & (log_odds_ratio > 0)
    scale = np.concatenate(
        [log_odds_ratio[is_selected], np.full(len(earlier), 3.0), [10.0]]
    )
    design_matrix = _build_design_matrix(texts, features[is_selected], earlier)
    scaled_matrix = design_matrix._replace(
        value=design_matrix.value * scale[design_matrix.column]
    )
    return CategoryModel(
        features[is_selected], scale * fit_logistic(scaled_matrix, answers, training)
    )


def _build_design_matrix(
    texts: Features, features: np.ndarray, earlier: Sequence[np.ndarray]
) -> SparseMatrix:
    column = pd.Index(features).get_indexer(texts.feature)
    is_selected = column >= 0
    dense_columns = [*earlier, np.ones(texts.count)]
    return SparseMatrix(
        (texts.count, len(features) + len(dense_columns)),
        np.concatenate(
            [
                texts.row[is_selected],
                np.tile(np.arange(texts.count), len(dense_columns)),
            ]
        ),
        np.concatenate(
            [
                column[is_selected],
                len(features) + np.repeat(np.arange(len(dense_columns)), texts.count),
            ]
        ),
        np.concatenate([texts.value[is_selected], *dense_columns]),
    )


def _best_threshold(probabilities: np.ndarray, answers: np.ndarray) -> float:
    """Return the threshold with the highest F1 score, breaking ties by proximity to 0.5."""
    if not answers.any():
        return np.inf

    def score_threshold(threshold: float) -> tuple[float, float]:
        flagged = probabilities >= threshold
        return answers[flagged].sum() / (flagged.sum() + answers.sum()), -abs(
            threshold - 0.5
        )

    return float(max(np.linspace(0.2, 0.8, 13), key=score_threshold))
