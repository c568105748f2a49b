"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = """row row_key key kept content range node n size score found draw pattern copies length start offset bytes
    sequence_id labels places n_tokens fingerprint spans class_id rejected""".split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate ``num_words`` space-separated random words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        (-1, None, "en", "web"),
        (-2, "", None, "web"),
        (-3, " \t\r\n ", "en", None),
        (None, random_text(101, 60), "en", "web"),
        (-4, random_text(101, 60), "en", "books"),
        (None, None, None, None),
        (-5, random_text(102, 70), "en", "web"),
        (-5, random_text(102, 70), "en", "web"),
        (-5, random_text(103, 70), "en", "books"),
        (-6, random_text(104, 30_000), "en", "books"),
        (-7, "Größe 😀 İstanbul ΟΔΟΣ é a b \x00 日本語", "de", "Ünïcode"),
        (2**63 - 1, "1234 !!!", "en", ""),
    ]


def create_docs_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples, adding columns to test name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def nulls_last(doc_id: int | None) -> tuple:
    """Return a sort key that orders ids ascending with nulls last."""
    return doc_id is None, doc_id or 0
