"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    rows_with_invalid_ids,
    with_conflicting_columns,
)
from tests.work import recorded_work
from tillwind.llm import jaccard_join
from tillwind.llm.shingles import JaccardSimilarity


def shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold_pct):
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in overlaps
        if overlap and 100 * overlap >= threshold_pct * union
    ]


def expected_clusters(sets, threshold_pct):
    clusters = {set_id: {set_id} for set_id in sets}
    for a, b, _ in brute_force_similar_pairs(sets, threshold_pct):
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def generate_near_duplicate_texts(seed):
    """Generate groups around the threshold, a chain of overlapping texts, texts sharing a long prefix, and tiny texts."""
    rng = random.Random(seed)
    texts = []
    for num_words, num_copies in [
        (150, 150),
        (60, 40),
        (400, 20),
        (12, 15),
        *[(rng.randint(20, 200), 3) for _ in range(25)],
    ]:
        base = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + num_words // 25))
            for _ in range(num_copies)
        ]
    chain_words = generate_text(rng, 400).split()
    prefix = generate_text(rng, 100)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [f"{prefix} {generate_text(rng, rng.randrange(25))}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(60)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    ("similarity", "counter_bits"),
    [(JaccardSimilarity(3, 90), 18), (JaccardSimilarity(2, 50), 12)],
    ids=str,
)
def test_finds_each_similar_pair_once_with_exact_similarity(
    spark, monkeypatch, similarity, counter_bits
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_CELL", 16)
    texts = generate_near_duplicate_texts(similarity.percent)
    set_ids = {}
    sets = {doc_id: shingles(text, similarity.words) for doc_id, text in texts.items()}
    membership = [
        (doc_id, set_ids.setdefault(shingle_set, doc_id) if shingle_set else doc_id)
        for doc_id, shingle_set in sets.items()
    ]
    pairs, members = jaccard_join.find_similar_pairs(
        create_documents_df(spark, list(texts.items())), similarity, counter_bits
    )
    assert_same_rows(
        rows(pairs),
        brute_force_similar_pairs(
            {set_id: shingle_set for shingle_set, set_id in set_ids.items()},
            similarity.percent,
        ),
    )
    assert_same_rows(rows(members), membership)


def test_clusters_are_connected_components_of_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_CELL", 16)
    texts = generate_near_duplicate_texts(1)
    sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(sets[doc_id]), min(members))
        for doc_id, members in expected_clusters(sets, 80).items()
    ]
    assert_same_rows(
        rows(
            jaccard_join.cluster_near_duplicates(
                create_documents_df(spark, list(texts.items()))
            )
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    distinct_docs = list(
        {(doc_id, text) for doc_id, text, _ in rows_with_invalid_ids()}
    )
    clusters = expected_clusters(
        {i: shingles(text, 5) for i, (_, text) in enumerate(distinct_docs)}, 80
    )
    groups = [
        {distinct_docs[i][0] for i in members}
        for members in set(map(frozenset, clusters.values()))
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows_with_invalid_ids()))
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        rows(deduplicated.select("doc_id")),
        [(min(ids - {None}, default=None),) for ids in groups],
    )


def test_large_cluster_shuffles_bounded_rows_per_document(spark, tmp_path):
    rng, num_docs = random.Random(9), 5000
    base = generate_text(rng, 200)
    docs = create_documents_df(
        spark, [(i, f"{apply_random_edits(rng, base, 1)} {i}") for i in range(num_docs)]
    )
    with recorded_work(spark, tmp_path) as metrics:
        assert set(
            rows(jaccard_join.cluster_near_duplicates(docs).select("component_id"))
        ) == {(0,)}
    assert metrics.rows_shuffled < 40 * num_docs
