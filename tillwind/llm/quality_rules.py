"""Rule-based quality filtering: per-document text metrics and per-host boilerplate removal.

Menus, footers and banners appear as lines shared by many documents from the same host. They are detected by hashing
normalised lines and counting distinct documents per host and hash. A document that is mostly boilerplate is
rejected. Only hashes are shuffled for the counts, and the text is scanned twice.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.llm.corpus import document_key, pack_rows, unpack_rows
from tillwind.llm.expressions import let, lines, null_to_empty, remove_lines, words
from tillwind.operators.skew import find_hot_keys, lookup_join, salted_join
from tillwind.workspace import materialize_to_parquet

# Characters that are typical of markup and spam.
SYMBOL_PATTERN = "[#*$%&|<>]"

TEXT_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # A line is removed if it appears in more than `max_documents` of a host's documents, or in at least
    # `min_documents` that make up more than `max_host_share` of the host's documents.
    max_documents: int = 10
    min_documents: int = 3
    max_host_share: float = 0.5
    # A document is flagged as `depleted` if the removed lines exceed this fraction of its characters.
    max_removed_share: float = 0.7
    # A document fails the base rules if it has too few words, or too many words in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return every row with boilerplate removed from `text` and a `kept` flag for whether it passes the rules.

    Also adds the `TEXT_METRICS` of the original text, `base_failed`, `n_removed_lines` and `depleted`.
    Line comparison ignores case, digits and spacing; blank lines are preserved. Null hosts are grouped as one host.
    Null text stays null and fails the minimum word count. Duplicate rows are counted once and get the same result.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    host_key = F.xxhash64(docs[host_col]).alias("host")
    with_metrics = pack_rows(
        docs,
        host_key,
        text_measures(null_to_empty()).alias("measures"),
        F.length(null_to_empty()).alias("chars"),
    )
    line_hashes = _hash_lines(docs, host_key)
    hot_keys = find_hot_keys(line_hashes.filter("number = 0"), ["document", "host"])
    joined = salted_join(
        with_metrics,
        _find_boilerplate(line_hashes, limits),
        ["document", "host"],
        "left",
        hot_keys,
    )
    metrics = {name: F.col("measures")[name] for name in TEXT_METRICS}
    base_failed = (metrics["n_words"] < limits.min_words) | (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * metrics["n_words"]
    )
    is_mostly_boilerplate = F.coalesce(
        "removed_chars", F.lit(0)
    ) > limits.max_removed_share * F.col("chars")
    return unpack_rows(
        joined,
        text=remove_lines(F.col("row.text"), F.col("removed")),
        **metrics,
        base_failed=base_failed,
        kept=~base_failed & ~is_mostly_boilerplate,
        n_removed_lines=F.expr("CAST(coalesce(array_size(removed), 0) AS bigint)"),
        depleted=is_mostly_boilerplate,
    )


def text_measures(text: Column) -> Column:
    """Return a `TEXT_METRICS` struct counting words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(r"\S"))
    n_duplicate_lines = let(
        non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )

    def build_metrics(all_words: Column) -> Column:
        values = [
            F.size(all_words),
            F.length(F.concat_ws("", all_words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            n_duplicate_lines,
            F.when(
                F.size(all_words) > 3, _words_in_repeated_windows(all_words)
            ).otherwise(0),
        ]
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(TEXT_METRICS, values, strict=True)
            ]
        )

    return let(words(text), build_metrics)


def _words_in_repeated_windows(all_words: Column) -> Column:
    """Count words in repeated trigrams. Sorts by integer hash first and compares text only for duplicate hashes."""

    def get_trigram(start: Column) -> list[Column]:
        return [all_words[start], all_words[start + 1], all_words[start + 2]]

    def key_by_hash(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def key_by_text(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    candidate_starts = _duplicate_window_starts(
        F.transform(F.sequence(F.lit(0), F.size(all_words) - 3), key_by_hash),
        key=lambda window: F.shiftright(window, 32),
        start=lambda window: window.bitwiseAND(2**32 - 1).cast("int"),
    )
    duplicate_starts = _duplicate_window_starts(
        F.transform(candidate_starts, key_by_text),
        key=itemgetter("phrase"),
        start=itemgetter("start"),
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(duplicate_starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _duplicate_window_starts(
    windows: Column, key: Callable[[Column], Column], start: Callable[[Column], Column]
) -> Column:
    """Return the start positions of windows with a duplicate key. Sorting makes this O(n log n) rather than O(n^2)."""

    def find_adjacent_duplicates(sorted_windows: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(sorted_windows))
        duplicate_indices = F.filter(
            indices,
            lambda i: key(F.get(sorted_windows, i))
            == key(F.get(sorted_windows, i - 1)),
        )
        start_pairs = F.transform(
            duplicate_indices,
            lambda i: F.array(start(sorted_windows[i - 1]), start(sorted_windows[i])),
        )
        return F.array_distinct(F.flatten(start_pairs))

    return let(F.sort_array(windows), find_adjacent_duplicates)


def _hash_lines(docs: DataFrame, host_key: Column) -> DataFrame:
    """Return one row per line with `document`, `host`, `number`, `chars` and its hash as `line` (null if blank)."""
    normalised = F.trim(F.regexp_replace(F.lower("line"), r"[\s\d]{2,}|[\t-\r\d]", " "))
    numbered_lines = docs.select(document_key(), host_key, "text").select(
        "document", "host", F.posexplode(lines(null_to_empty())).alias("number", "line")
    )
    return materialize_to_parquet(
        numbered_lines.select(
            "document",
            "host",
            "number",
            F.length("line").alias("chars"),
            normalised.alias("line"),
        ).withColumn("line", F.expr("unhex(md5(nullif(line, '')))")),
        "host-lines",
    )


def _find_boilerplate(line_hashes: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the `removed` line numbers and `removed_chars` for each `document` and `host` that has boilerplate."""
    non_blank_lines = line_hashes.filter("line IS NOT NULL")
    host_counts = (
        line_hashes.filter("number = 0")
        .groupBy("host")
        .agg(F.count_distinct("document").alias("host_documents"))
    )
    line_counts = non_blank_lines.groupBy("host", "line").agg(
        F.count_distinct("document").alias("documents")
    )
    candidates = materialize_to_parquet(
        line_counts.filter(
            F.col("documents") >= min(limits.min_documents, limits.max_documents + 1)
        ),
        "shared",
    )
    boilerplate = salted_join(candidates, host_counts, ["host"]).filter(
        F.col("documents")
        > F.least(
            F.lit(limits.max_documents), limits.max_host_share * F.col("host_documents")
        )
    )
    removed_lines = lookup_join(
        non_blank_lines,
        materialize_to_parquet(boilerplate.select("host", "line"), "boilerplate"),
        ["host", "line"],
        "semi",
    )
    return (
        removed_lines.groupBy("document", "host")
        .agg(F.expr("collect_set(struct(number, chars)) AS found"))
        .selectExpr(
            "document",
            "host",
            "found.number AS removed",
            "aggregate(found.chars, 0L, (total, chars) -> total + chars) AS removed_chars",
        )
    )
