"""Tests for per-host boilerplate removal and quality filtering."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_read_count,
)
from tillwind.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    text_measures,
)


@pytest.mark.usefixtures("at_scale")
def test_removes_lines_above_host_thresholds_and_rejects_mostly_boilerplate_documents(
    spark,
):
    rng = random.Random(10)
    banner, cases = generate_text(rng, 200), []

    def add_cases(host, template, expected, count=1, kept=True, doc_id=None):
        for i in range(count):
            body = generate_text(rng, 60)
            cases.append(
                (
                    doc_id or len(cases),
                    template.format(body, 7**i),
                    host,
                    expected.format(body),
                    kept,
                )
            )

    add_cases("big", "Page {1} of  the Menu\n{0}\n\n{1}", "{0}\n\n1")
    add_cases("big", "{0}\n PAGE {1} OF THE MENU", "{0}", count=4)
    add_cases(
        "big", "{0}\nfour times\nfour times", "{0}\nfour times\nfour times", count=4
    )
    add_cases("big", f"{banner}\n{{0}}", "{0}", count=5, kept=False)
    add_cases("other", "{0}\nPage 1 of the menu", "{0}\nPage 1 of the menu", count=2)
    add_cases(None, "{0}\nmost of a small host", "{0}", count=3, doc_id=77)
    add_cases(None, "{0}", "{0}")
    cases += [cases[-1]] * 5 + [
        (None, None, None, None, False),
        (None, "too short", "big", "too short", False),
    ]

    docs = with_conflicting_columns(
        create_documents_df(spark, [case[:3] for case in cases])
    )
    result = apply_quality_rules(docs, limits=QualityThresholds(max_documents=4))
    assert_same_rows(
        rows(result.select("doc_id", "text", "kept")),
        [(case[0], *case[3:]) for case in cases],
    )


@pytest.mark.usefixtures("at_scale")
def test_skewed_blank_rows_are_salted_without_a_third_scan(spark):
    docs, rows_read = with_read_count(
        create_documents_df(
            spark, [(None, None)] * 20 + [(n, "Menu") for n in range(40)]
        )
    )
    result = apply_quality_rules(docs).select("text", "depleted")
    assert Counter(rows(result)) == {(None, False): 20, ("", True): 40}
    assert rows_read.value == 2 * 60
    assert "_salt" in result._jdf.queryExecution().optimizedPlan().toString()


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    candidates = spark.range(400_000).selectExpr("concat('w', id) AS word")
    hash_groups = candidates.groupBy(
        F.expr("shiftleft(xxhash64('a', 'b', word), 32)")
    ).agg(F.min("word"), F.max("word"))
    _, word_a, word_b = hash_groups.filter("`min(word)` != `max(word)`").first()
    texts = [
        f"a b {word_a} x a b {word_b}",
        f"a b {word_a} x a b {word_b} y a b {word_a}",
        "a b c d",
        "x x x x",
    ]
    repeat_counts = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", text_measures(F.col("text"))["n_repeat_words"]
    )
    assert rows(repeat_counts) == list(enumerate([0, 6, 0, 4]))
