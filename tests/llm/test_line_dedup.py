"""Tests for line deduplication and its store of sorted runs."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tests.llm.corpora import (
    create_documents_df,
    with_conflicting_columns,
    with_read_count,
)
from tillwind.llm.line_dedup import LineRunStore, drop_repeated_lines


def test_deduplicates_across_batches_using_compacted_runs(spark, tmp_path):
    rng = random.Random(1)
    doc_freq = Counter()
    levels = []
    for batch in range(4):
        texts = {
            10 * batch + n: [f"line {rng.randrange(25)}" for _ in range(4)]
            for n in range(5)
        }
        doc_freq.update(line for lines in texts.values() for line in set(lines))
        store = LineRunStore(spark, str(tmp_path), min_documents=3, fan_in=2, buckets=2)
        cleaned = store.admit(
            create_documents_df(
                spark, [(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()]
            ),
            batch,
        )
        expected = {
            doc_id: "\n".join(line for line in lines if doc_freq[line] < 3)
            for doc_id, lines in texts.items()
        }
        assert dict(rows(cleaned.select("doc_id", "text"))) == expected
        levels.append([run.level for run in store.runs])
    assert levels == [[0], [1], [1, 0], [2]]

    hashes_per_file = [
        pq.read_table(path)["line_hash"].to_pylist()
        for path in (tmp_path / store.runs[0].name).glob("part-*")
    ]
    assert len(hashes_per_file) == 2 and sum(map(len, hashes_per_file)) == len(doc_freq)
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_replay_after_restart_is_idempotent_and_skipping_a_batch_fails(spark, tmp_path):
    docs = create_documents_df(spark, [(1, "Menu\nfirst"), (2, "Menu\nsecond")])
    for _ in range(2):
        store = LineRunStore(spark, str(tmp_path), min_documents=2, buckets=2)
        assert rows(store.admit(docs, batch=0).select("doc_id", "text")) == [
            (1, "first"),
            (2, "second"),
        ]
    with pytest.raises(ValueError, match="next batch is number 1"):
        store.admit(docs, batch=2)


def test_counts_duplicate_rows_once_and_preserves_extra_columns(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "twice\nMenu"),
            (1, "twice\nMenu"),
            (None, " menu\t\n\nown"),
            (None, "MENU"),
            (2, None),
            (3, "Été\n"),
            (4, "été\n"),
        ],
    )
    cleaned = drop_repeated_lines(
        with_conflicting_columns(docs), min_documents=2, batches=2
    )
    assert Counter(
        rows(cleaned.select("doc_id", "text", "n_lines", "n_dropped"))
    ) == Counter(
        [
            (1, "twice", 2, 1),
            (1, "twice", 2, 1),
            (None, "\nown", 3, 1),
            (None, "", 1, 1),
            (2, None, 1, 0),
            (3, "Été\n", 2, 0),
            (4, "été\n", 2, 0),
        ]
    )
    assert cleaned.columns == [*with_conflicting_columns(docs).columns, "n_dropped"]


@pytest.mark.usefixtures("at_scale")
def test_skewed_blank_rows_are_salted_without_a_third_scan(spark):
    docs, rows_read = with_read_count(
        create_documents_df(
            spark, [(None, None)] * 20 + [(n, "\nMenu") for n in range(40)]
        )
    )
    cleaned = drop_repeated_lines(docs, batches=1).select("text", "n_dropped")
    assert Counter(rows(cleaned)) == {(None, 0): 20, ("", 1): 40}
    assert rows_read.value == 2 * 60
    assert "_salt" in cleaned._jdf.queryExecution().optimizedPlan().toString()
