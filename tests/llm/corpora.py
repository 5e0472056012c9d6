"""Small test corpora. All texts are synthetic."""

import random
from itertools import accumulate, product
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.odd_tables import create_df
from tillwind.llm.corpus import SCHEMAS

VOCABULARY = [
    "".join(letters) for letters in product("bdgkmprst", "aeiou", "lnr", "aéox")
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Names that operators use for intermediate or output columns, and names that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "Kept",
    "size",
    "position",
    "line",
    "words",
    "host",
    "stays",
    "dropped",
    "found",
    "shard",
    "n_lines",
    "flagged",
    "origin",
    "_salt",
    "_hash",
    "a.b",
    "odd `name`",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies, as in natural language."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        replacement = rng.choice([[], [rng.choice(VOCABULARY)]] if index else [["x"]])
        words[index : index + rng.choice([0, 1, 1])] = replacement
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return create_df(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` as map columns, which Spark can't compare or hash."""
    return docs.select(
        "*",
        *[
            F.create_map(F.lit("made"), F.lit("up")).alias(name)
            for name in CONFLICTING_COLUMNS
        ],
    )


def with_read_count(docs: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same documents and an accumulator that counts the rows read from them."""
    rows_read = docs.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return docs.mapInArrow(count_rows, docs.schema), rows_read


def edge_case_rows() -> list[tuple]:
    """Return document rows with unique ids and edge-case texts and sources."""
    rng = random.Random(3)
    base = generate_text(rng, 120)
    texts = [
        None,
        None,
        "",
        " ",
        "\n",
        " \t\x0b\x0c\r\n",
        "one",
        "ONE",
        "two words",
        "two\twords ",
        "ÉCOLE école   İ ǅ",
        "a b c a b c a b c",
        "x x x x",
        "same\nsame\n same\n\n\nsame",
        "\U0001f950 ▁ \x00 #*$%&|<>",
        " \x85\x1c",
        "CC BY cc-by; Apache\nLicense, the MIT-license, émit license",
        "GNU General Public License",
        base,
        base,
        base.upper(),
        base.replace(" ", "  "),
        *[apply_random_edits(rng, base, i % 6) for i in range(24)],
        *[
            f"{generate_text(rng, 70)}\n{rng.choice(['Home', ' HOME ', 'home\r'])}\nÉté\n\nAlmost {n % 3}"
            for n in range(27)
        ],
        generate_text(rng, 30_000),
    ]
    ids = rng.sample(
        [-(2**63), -1, 0, 2**63 - 1, *range(1, len(texts) - 3)], len(texts)
    )
    return [
        (*pair, rng.choice(["hot", "hot", "Z", "é", "", None]))
        for pair in zip(ids, texts, strict=True)
    ]


def rows_with_invalid_ids() -> list[tuple]:
    """Return the edge-case rows plus duplicate rows, null ids and an id shared by two different texts."""
    rows = edge_case_rows()
    null_id_rows = [
        (None, "nameless", None),
        (None, None, None),
        (None, rows[18][1], "hot"),
    ]
    return [*rows, *rows[15:25], *null_id_rows, (1, "twin", "Z")]


def write_corpus(spark: SparkSession, data_dir: Path, rows: list[tuple]) -> str:
    """Write the documents, and random labels for half of them, to `data_dir` and return its path."""
    rng = random.Random(4)
    labels = [
        (row[0], rng.choice([0, 1, None]), rng.choice([0, 0, 0, 0, 1, None]))
        for row in rows[::2]
    ]
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)
