"""License notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a `threshold` fraction of the template's distinct words. Templates
are grouped by length, and each group has its own blocks: sliding windows twice as long as its longest template, with
50% overlap. A notice therefore fits in one block regardless of line wrapping, and the words of a short template count
only if they occur close together.

Words are ordered by corpus-wide block frequency, rarest first. Two sets with enough overlap share a word in their
prefixes under that order, so only prefixes are joined. Length and positional filters (Xiao, Wang, Lin and Yu,
WWW 2008) prune most candidate pairs and the rest are verified exactly, so there are no false negatives.
Words outside the template vocabulary cannot contribute to an overlap and are dropped up front. The size of all
collected or broadcast data is bounded by the templates.
"""

import math
import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.llm.expressions import ascii_lower, let, null_to_empty
from tillwind.operators.stack import literal_rows
from tillwind.workspace import materialize_to_parquet

# Matches a word in lowercased text: ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# License names matched as consecutive words anywhere in a text, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Distinctive sentences from the standard notices of public licenses, with their labels.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS",
    ),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc-by", "licensed under Creative Commons Attribution"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("proprietary", "All rights reserved"),
]

# Minimum ratio of a template's word count to that of the longest template in its length group.
_CLASS_SHARE = 0.75

Templates = Sequence[tuple[str, str]]


def find_notices(
    docs: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Return one row per match: `doc_id`, `block_start` (word offset), `template` index, `label` and `containment`."""
    matches = _match_templates(
        _scan_blocks(docs, templates, PHRASES), templates, threshold
    )
    return matches.select("doc_id", "block_start", "template", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return a license summary for every row, including duplicates and null ids. Null text is treated as empty.

    `n_base` counts occurrences of `phrases`, `first_word` and `last_word` are the word offsets of the first and last
    occurrence, and `base_labels` lists the phrase labels. `labels` also includes the labels of matching templates, and
    `score` is the maximum containment, or 0 if no template matches. Other columns are ignored, and empty input returns
    no rows.
    """
    scanned = _scan_blocks(docs, templates, phrases)
    match_summary = (
        _match_templates(scanned, templates, threshold)
        .groupBy("row")
        .agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("score")
        )
    )
    return scanned.join(match_summary, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS bigint) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(mentions.label, coalesce(matched, array()))), ',') AS labels",
        "coalesce(score, 0D) AS score",
    )


def template_words(text: str) -> list[str]:
    """Split a template or phrase into words using the same rules as for documents."""
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def block_strides(templates: Templates) -> list[int]:
    """Return the block stride, in words, for each template. A block is two strides long."""
    lengths = [len(template_words(text)) for _, text in templates]
    if not lengths or not all(lengths):
        raise ValueError("there must be a template, and each must have a word")
    stride_by_length, group_max = {}, max(lengths)
    for length in sorted(set(lengths), reverse=True):
        if length < _CLASS_SHARE * group_max:
            group_max = length
        stride_by_length[length] = group_max
    return [stride_by_length[length] for length in lengths]


def _scan_blocks(
    docs: DataFrame, templates: Templates, phrases: Mapping[str, str]
) -> DataFrame:
    """Extract each row's phrase mentions and per-block template words, keyed by stride, in a single pass."""
    vocabularies = {}
    for stride, (_, text) in zip(block_strides(templates), templates, strict=True):
        vocabularies.setdefault(stride, set()).update(template_words(text))
    words = F.col("words")

    def build_half_blocks(stride: int) -> Column:
        vocabulary = sorted(vocabularies[stride])
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(stride)),
            lambda start: F.filter(
                F.slice(words, start, stride), lambda word: word.isin(vocabulary)
            ),
        )

    def merge_adjacent(half_blocks: Column) -> Column:
        return F.transform(
            half_blocks,
            lambda half, i: F.array_union(
                half, F.coalesce(F.get(half_blocks, i + 1), half)
            ),
        )

    blocks = F.array(
        *[let(build_half_blocks(stride), merge_adjacent) for stride in vocabularies]
    )
    tokenized = docs.select(
        "doc_id",
        F.regexp_extract_all(
            ascii_lower(null_to_empty()), F.lit(WORD_PATTERN), 0
        ).alias("words"),
    )
    scanned = tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        _find_mentions(words, phrases).alias("mentions"),
        F.map_from_arrays(F.lit(list(vocabularies)), blocks).alias("blocks"),
    )
    return materialize_to_parquet(scanned, "license-blocks")


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty_mentions = F.array().cast("array<struct<start: bigint, label: string>>")

    def match_phrase(joined_words: Column, phrase: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: F.slice(words, i + 1, len(phrase)) == F.lit(phrase),
        )
        mentions = F.transform(
            starts,
            lambda i: F.struct(
                i.cast("long").alias("start"), F.lit(label).alias("label")
            ),
        )
        return F.when(joined_words.contains(" ".join(phrase)), mentions).otherwise(
            empty_mentions
        )

    def match_all_phrases(joined_words: Column) -> Column:
        return F.concat(
            empty_mentions,
            *[
                match_phrase(joined_words, template_words(text), label)
                for text, label in phrases.items()
            ]
        )

    return let(F.concat_ws(" ", words), match_all_phrases)


def _match_templates(
    scanned: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    word_sets = [set(template_words(text)) for _, text in templates]
    min_overlaps = [math.ceil(threshold * len(words) - 1e-9) for words in word_sets]
    block_words = F.flatten(F.flatten(F.map_values("blocks")))
    frequency = dict(
        scanned.select(F.explode(block_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    rarest_first = sorted(
        set().union(*word_sets), key=lambda word: (frequency.get(word, 0), word)
    )
    rank_by_word = {word: rank for rank, word in enumerate(rarest_first, 1)}

    template_lookup, prefixes, strides = [], [], block_strides(templates)
    for template_id, ((label, _), words) in enumerate(
        zip(templates, word_sets, strict=True)
    ):
        ranks = sorted(map(rank_by_word.get, words))
        template_lookup.append(
            {"template": template_id, "label": label, "wanted": ranks}
        )
        common_fields = {
            "stride": strides[template_id],
            "template": template_id,
            "needed": min_overlaps[template_id],
        }
        prefixes += [
            {
                "token": token,
                **common_fields,
                "template_rest": len(ranks) - 1 - position,
            }
            for position, token in enumerate(
                ranks[: len(ranks) - min_overlaps[template_id] + 1]
            )
        ]
    spark = scanned.sparkSession
    prefix_index = literal_rows(
        spark,
        prefixes,
        "token bigint, stride int, template int, needed int, template_rest int",
    )
    template_lookup = literal_rows(
        spark, template_lookup, "template int, label string, wanted array<bigint>"
    )

    # Blocks without an indexed word cannot match, so filter them out before sorting their tokens.
    indexed_words = sorted({rarest_first[entry["token"] - 1] for entry in prefixes})
    sorted_tokens = F.sort_array(
        F.transform("words", lambda word: F.array_position(F.lit(rarest_first), word))
    )
    blocks = (
        scanned.select("row", "doc_id", F.explode("blocks").alias("stride", "windows"))
        .select(
            "row", "doc_id", "stride", F.posexplode("windows").alias("block", "words")
        )
        .filter(
            (F.size("words") >= min(min_overlaps))
            & F.exists("words", lambda word: word.isin(indexed_words))
        )
        .select(
            "row",
            "doc_id",
            "stride",
            F.expr("block * stride AS block_start"),
            sorted_tokens.alias("tokens"),
        )
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - min(min_overlaps) + 1)
    candidates = (
        blocks.select("*", F.posexplode(prefix).alias("position", "token"))
        .join(F.broadcast(prefix_index), ["stride", "token"])
        .filter("size(tokens) >= needed AND position <= size(tokens) - needed")
        .groupBy(*blocks.columns, "template", "needed")
        .agg(
            F.expr(
                "count(*) + min(least(template_rest, size(tokens) - 1 - position)) AS attainable"
            )
        )
        .filter("attainable >= needed")
    )
    return (
        candidates.join(F.broadcast(template_lookup), "template")
        .withColumn("overlap", F.expr("size(array_intersect(tokens, wanted))"))
        .filter("overlap >= needed")
        .withColumn("containment", F.expr("overlap / size(wanted)"))
    )
