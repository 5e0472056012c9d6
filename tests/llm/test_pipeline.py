"""End-to-end tests that each pipeline stage takes effect. A made-up marker word stands in for toxic content."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import rows
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    rows_with_invalid_ids,
    with_conflicting_columns,
    write_corpus,
)
from tests.odd_tables import create_df
from tillwind.llm.corpus import SCHEMAS
from tillwind.workspace import materialize_to_parquet


def test_stages_remove_injected_defects_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(1000, 1100)}
    toxic = {
        doc_id: f"{generate_text(rng, 50)} zzgrr zzgrr zzgrr"
        for doc_id in range(2000, 2040)
    }
    near_duplicates = {
        doc_id + 2000: apply_random_edits(rng, clean[doc_id], 1)
        for doc_id in range(1000, 1010)
    }
    input_rows = [
        (n, f"{text}\nShare this page", f"s{n % 2}")
        for n, text in (clean | toxic | near_duplicates).items()
    ]
    input_rows.append((4000, "share this page", "s0"))
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in [*clean, *toxic][::2]]
    create_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs, results = (
        with_conflicting_columns(
            create_documents_df(spark, input_rows + rows_with_invalid_ids())
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert not results or docs.dtypes == create_documents_df(spark, []).dtypes
        input_files, docs = sorted(docs.inputFiles()), materialize_to_parquet(
            stage(spark, docs, str(tmp_path)), name
        )
        results.append(rows(docs.filter("doc_id BETWEEN 1000 AND 4000")))
    non_toxic, line_deduped, near_deduped, mixed, encoded = results
    assert [row[0] for row in non_toxic] == [*clean, *near_duplicates, 4000]
    assert {row[0]: row[1] for row in line_deduped} == clean | near_duplicates
    assert all(n_chars == len(text) for _, text, _, _, n_chars in line_deduped)
    assert [row[0] for row in near_deduped] == list(clean)
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert [row[0] for row in encoded] == [row[0] for row in mixed]
    assert all(
        len(samples) == 2 and round_trip for _, _, samples, round_trip in encoded
    )
    training_order = [
        doc_id
        for file in input_files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert [row.doc_id for row in docs.orderBy("place").collect()] == training_order


@pytest.mark.usefixtures("at_scale")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
