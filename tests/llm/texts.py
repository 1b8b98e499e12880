"""Synthetic documents and helpers for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "naïve Ünïcödé 中文 😀 text\u00a0with\u2003odd \x00 gaps\r\n\n"
    "  and <|endoftext|> it's \u0301 3.14",
]

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]

# Column names that the operators use internally, plus some that require quoting.
_CONFLICTING_COLUMNS = (
    "row",
    "shard",
    "count",
    "label",
    "features",
    "text_key",
    "level_0",
    "a.b",
    "c`d",
)


def words(count: int, seed: int) -> list[str]:
    """Generate a random word sequence in which trigrams rarely repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(count: int, seed: int) -> str:
    """Generate text of ``count`` words, with 10 words per sentence and 30 per line."""
    prose_words = words(count, seed)
    for sentence_end in (*range(9, count - 1, 10), count - 1):
        prose_words[sentence_end] += "."
    return "\n".join(
        " ".join(prose_words[start : start + 30]) for start in range(0, count, 30)
    )


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples; omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with at most three partitions; see `make_documents_table`."""
    return spark.createDataFrame(make_documents_table(rows)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with potentially conflicting names, each set to the string ``extra``."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*_CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    """Assert that the default columns added by `with_conflicting_columns` are unchanged."""
    assert {row[name] for row in rows for name in _CONFLICTING_COLUMNS} == {"extra"}


def stored(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a Parquet table as a list of row dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
