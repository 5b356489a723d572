"""Builders and helpers for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import showloom.llm
from showloom.llm.rows import WORD_PATTERN, column
from showloom.llm.tables import TABLE_SCHEMAS
from tests.support import frame

SYLLABLES = "ba be di do fa ke lo lu mi na ne or pa ra ri sa se ta ti un ve é".split()

# Column names that the operators use internally or that require quoting.
CLASHING_COLUMNS = (
    "key id row set node load weight queue draw slice through host lines hash word classes "
    "training digest payload first signatures component input_0 _slice _serial _lane a.b `c"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic text. Texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(SYLLABLES, k=3))

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"new{n}" if n in positions else word for n, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words, treating null as empty."""
    return re.findall(WORD_PATTERN, text or "")


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, ties and duplicates."""
    rows = [(n, generate_text(n), "en", f"s{n % 3}") for n in range(12)]
    rows += [
        (20, None, "en", "s0"),
        (21, "", None, "s1"),
        (22, " \t\n\r\x0b\x0c ", "en", None),
        (23, "\n".join(generate_text(100 + n, 100) for n in range(60)), "en", "s2"),
        (24, "x" * 30_000, "en", "s2"),
        (25, "Ünï ÇODE 日本語 😀 é\xa0no\x1cbreak \x00 <|endoftext|> İ", "xx", "É"),
        (26, "two Words", "en", ""),
        (27, generate_text(1), "en", "s1"),
        (28, generate_text(28), "en", None),
        (28, generate_text(28), "en", None),
        (29, generate_text(29), "en", "s0"),
        (29, generate_text(30), "en", "s0"),
        (None, generate_text(31), "en", "s0"),
        (None, None, None, None),
        (-(2**62), "spam ### spam\n" * 20, "en", "s1"),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``documents`` DataFrame, filling omitted trailing columns with nulls."""
    return frame(spark, TABLE_SCHEMAS["documents"], rows)


def texts(spark: SparkSession, doc_texts: Iterable[str | None]) -> DataFrame:
    """Create a ``documents`` DataFrame from texts, with sequential IDs starting at 0."""
    return documents(spark, enumerate(doc_texts))


def collect_by_doc_id(df: DataFrame, column_name: str) -> list:
    """Collect one column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column_name).collect())]


def write_corpus(
    spark: SparkSession, corpus_dir: Path, **rows: Iterable[Sequence]
) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = frame(spark, schema, rows.get(name, ())).toArrow()
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a corpus table as dictionaries."""
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def sql_rows(corpus_dir: str, query_name: str) -> list[tuple]:
    """Run a packaged DuckDB query against the corpus documents and return its rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        path = Path(showloom.llm.__file__).with_name("sql") / f"{query_name}.sql"
        return connection.sql(path.read_text(encoding="utf-8")).fetchall()


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` and any extra columns, each populated with its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def assert_passes_through(result_df: DataFrame, rows: int) -> None:
    """Assert that the row count matches, clashing columns are unchanged and names are unique."""
    assert (
        result_df.select(*map(column, CLASHING_COLUMNS)).collect()
        == [tuple(CLASHING_COLUMNS)] * rows
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
