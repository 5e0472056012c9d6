"""Test shard balancing, group co-location and slot ordering."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    rows_with_invalid_ids,
    with_conflicting_columns,
)
from tillwind.llm import sharding


def test_pack_vectors_maximizes_dot_product_with_residual_capacity():
    residual = np.array([[0.5, 0.1, 1.0], [0.5, 1.0, 0.1], [0.05, 9.0, 9.0]])
    assert sharding.pack_vectors(
        np.array([[0.1, 0.0, 0.5], [0.1, 0.5, 0.0]]), residual
    ).tolist() == [0, 1]
    assert residual[:2] == pytest.approx(np.array([[0.4, 0.1, 0.5], [0.4, 0.5, 0.1]]))


@pytest.mark.usefixtures("at_scale")
def test_shards_balance_bytes_tokens_and_rows_and_split_only_oversized_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "GROUPS_PER_LANE", 400)
    rng = random.Random(11)
    texts = [
        generate_text(rng, int(rng.lognormvariate(3, 1)) + 3).replace(
            " ", rng.choice(" _")
        )
        for _ in range(2000)
    ]
    texts += [texts[0]] * 120 + texts[1:200] + ["a third of all rows"] * 1100
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    assigned_df = sharding.assign_shards(docs_df, 8)
    assigned_pdf = (
        assigned_df.toPandas().sort_values("doc_id").assign(text=texts, rows=1)
    )

    shard_totals = assigned_pdf.groupby("shard")[["bytes", "tokens", "rows"]].sum()
    assert list(shard_totals.index) == list(range(8))
    assert (
        (shard_totals / shard_totals.mean() - 1).abs().max() < [0.01, 0.05, 0.1]
    ).all()
    assert [
        text
        for text, shard_count in assigned_pdf.groupby("text").shard.nunique().items()
        if shard_count > 1
    ] == [texts[-1]]
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned_pdf.groupby("shard").slot
    )
    assert list(assigned_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in texts
    ]
    assert list(assigned_pdf.bytes) == [len(text.encode()) + 16 for text in texts]
    assert rows(sharding.assign_shards(docs_df.repartition(3), 8)) == rows(assigned_df)


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows_with_invalid_ids())
    )
    sharding.write_shards(docs_df, f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert rows(written_df.select("doc_id", "text")) == rows(
        docs_df.select("doc_id", "text")
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        parts = [
            pq.ParquetFile(path).read() for path in sorted(shard_dir.glob("part-*"))
        ]
        slots = [slot for part in parts for slot in part["slot"].to_pylist()]
        assert slots == list(range(len(slots)))
