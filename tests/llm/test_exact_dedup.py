"""Tests for exact deduplication and its tree merge of digest runs."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    create_documents_df,
    rows_with_invalid_ids,
    with_conflicting_columns,
)
from tests.odd_tables import create_df
from tillwind.llm import exact_dedup


@pytest.mark.parametrize("fan_in", [2, 3])
def test_digest_collisions_do_not_merge_different_texts(spark, monkeypatch, fan_in):
    monkeypatch.setattr(exact_dedup, "ENTRIES_PER_BLOCK", 3)
    rng = random.Random(2)
    digests = [-(2**63), 2**63 - 1, *[rng.getrandbits(64) - 2**63 for _ in range(200)]]
    fingerprints, groups = [], defaultdict(list)
    for _ in range(3000):
        text_id = rng.choice([0, rng.randrange(900), rng.randrange(900)])
        doc_key = rng.randbytes(15) + bytes(2)
        sha256 = hashlib.sha256(str(text_id).encode()).digest()
        fingerprints.append((doc_key, digests[text_id % len(digests)], 5, sha256))
        groups[sha256].append(doc_key)
    df = create_df(
        spark, fingerprints, "document binary, digest bigint, length int, sha256 binary"
    ).repartition(11)
    expected = [
        (sha256, min(members), len(members))
        for sha256, members in groups.items()
        if len(members) > 1
    ]
    assert_same_rows(rows(exact_dedup.merge_fingerprints(df, fan_in)), expected)


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    groups = defaultdict(list)
    for doc_id, text, _ in rows_with_invalid_ids():
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    keep_ids = {
        text: min(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    docs = with_conflicting_columns(create_documents_df(spark, rows_with_invalid_ids()))

    actual = exact_dedup.find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(
        rows(actual),
        [
            (doc_id, keep_ids[text], len(ids))
            for text, ids in groups.items()
            for doc_id in ids
        ],
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        rows(deduplicated.select("doc_id")), [(doc_id,) for doc_id in keep_ids.values()]
    )
