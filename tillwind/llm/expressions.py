"""Column expressions for text. Whitespace means ASCII whitespace: space, and tab through carriage return."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be recomputed for every element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_to_empty(column: str = "text") -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ")


def words(text: Column) -> Column:
    """Split text into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.size(words(text)).cast("long")


def lines(text: Column) -> Column:
    """Split text on line feeds. An empty string produces one empty line."""
    return F.split(text, "\n")


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices. The text is unchanged if `line_indices` is null."""

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: all_lines[i]), "\n"
        )

    return F.when(line_indices.isNull(), text).otherwise(
        let(lines(text), join_remaining_lines)
    )
