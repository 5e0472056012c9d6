"""Tests for the license containment join against a brute-force comparison of every block with every template."""

import random

import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tillwind.llm.licenses import (
    TEMPLATES,
    block_strides,
    find_notices,
    scan_licenses,
    template_words,
)


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(5)
    strides = block_strides(TEMPLATES)
    license_words = [word for _, text in TEMPLATES for word in text.split()]
    texts = [
        " ".join(rng.choices(license_words, k=rng.randrange(120))) for _ in range(40)
    ]
    for i, (_, text) in enumerate(TEMPLATES * 4):
        texts.append(
            f"{generate_text(rng, rng.randrange(60))} {apply_random_edits(rng, text, i % 4)} {generate_text(rng, i)}"
        )
    expected = []
    for doc_id, text in enumerate(texts):
        words = template_words(text)
        for i, ((label, template), stride) in enumerate(
            zip(TEMPLATES, strides, strict=True)
        ):
            for start in range(0, len(words), stride):
                template_set = set(template_words(template))
                if (
                    containment := len(
                        template_set & set(words[start : start + 2 * stride])
                    )
                    / len(template_set)
                ) >= threshold:
                    expected.append((doc_id, start, i, label, containment))
    assert len(expected) > 20
    assert_same_rows(
        rows(
            find_notices(
                create_documents_df(spark, list(enumerate(texts))), threshold=threshold
            )
        ),
        expected,
    )


def test_labels_line_wrapped_notice_without_license_name(spark):
    notice = "Redistribution and use in source\n * and binary forms, with or without\n * modification, are permitted\n"
    notice += " * provided that these following conditions are met:"
    long_text = f"{generate_text(random.Random(6), 100_000)}\n{notice} MIT license"
    docs = create_documents_df(
        spark,
        [
            (1, notice),
            (1, notice),
            (None, long_text),
            (None, None),
            (2, "Rights? All of them."),
        ],
    )
    assert_same_rows(
        rows(scan_licenses(with_conflicting_columns(docs)).drop("n_words")),
        [
            (1, 0, None, None, "", "bsd", 18 / 19),
            (1, 0, None, None, "", "bsd", 18 / 19),
            (None, 1, 100_021, 100_021, "mit", "bsd,mit", 18 / 19),
            (None, 0, None, None, "", "", 0.0),
            (2, 0, None, None, "", "", 0.0),
        ],
    )


def test_scattered_words_of_short_template_do_not_match(spark):
    # Synthetic texts with five filler words between consecutive template words.
    filler = f" {generate_text(random.Random(7), 5)} "
    texts = [
        filler.join(words)
        for _, text in TEMPLATES
        if len(words := template_words(text)) <= 5
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    assert set(rows(scan_licenses(docs).select("labels", "score"))) == {("", 0.0)}


def test_finds_every_template_at_any_offset(spark):
    rng = random.Random(8)
    cases = [
        (template_id, offset)
        for template_id in range(len(TEMPLATES))
        for offset in range(50)
    ]
    texts = [
        f"{generate_text(rng, offset)} {TEMPLATES[template_id][1]} {generate_text(rng, offset % 3)}"
        for template_id, offset in cases
    ]
    matches = find_notices(
        create_documents_df(spark, list(enumerate(texts))), threshold=1.0
    ).select("doc_id", "template")
    assert set(rows(matches)) >= {
        (doc_id, template_id) for doc_id, (template_id, _) in enumerate(cases)
    }


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="template"):
        find_notices(create_documents_df(spark, []), [("empty", "...")])
