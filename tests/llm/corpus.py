"""Small synthetic corpora and shared helpers for the tests."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook import crosscheck
from lotbook.sources.tables import table_path
from tests.compare import assert_rows

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": ["th", "er", "ing", "wh", "ou", "ed", "ly", "an"],
    "bb": ["sch", "ung", "ö", "keit", "ei", "pf", "ß", "an"],
    "cc": ["eau", "é", "oi", "que", "ç", "ment", "ou", "è"],
    "dd": ["ня", "ов", "ск", "при", "ы", "то", "же", "ла"],
}


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None
    source: str | None = None


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, texts with no words, a text longer than one slice, and duplicate rows and IDs.
EDGE_CASE_DOCS = [
    Doc(9001, None, "aa", "web"),
    Doc(9002, "", None, None),
    Doc(9003, " \t\r\n\x0b\x0c", "bb", ""),
    Doc(9004, "12 345 -- 6.7", "aa", "web"),
    Doc(9005, "no break\x1cnul\0here 𝒳 é İ 年金 #*$%&|<>", None, "年"),
    Doc(9006, generate_text(9006, 200_000), "aa", "web"),
    Doc(9007, "x" * 70_000, None, "web"),
    Doc(9008, generate_text(9008, 60), "aa", "books"),
    Doc(9008, generate_text(9008, 60), "aa", "books"),
    Doc(9008, generate_text(9009, 60, "bb"), "bb", "books"),
    Doc(None, generate_text(9008, 60), "aa", None),
    Doc(None, generate_text(9010, 70, "cc"), "cc", None),
    Doc(None, None, None, None),
    Doc(-(2**63), "One.", "aa", "web"),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    Score kept size digest row row_id doc_key group shard slot place first label ids n_tokens license replaced
    source_key epochs cut token count _result _row _key _place _head _asked _source _rule _copy
""".split()


def create_documents_df(spark: SparkSession, docs: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' own columns."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([Doc(*doc)._asdict() for doc in docs], schema)
    )
    return df.repartition(3).select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def stored(spark: SparkSession, data_dir: object, docs: Iterable[Sequence]) -> str:
    """Write the documents table as Parquet under `data_dir` and return that directory's path."""
    create_documents_df(spark, docs).write.parquet(
        table_path(str(data_dir), "documents")
    )
    return str(data_dir)


def assert_matches_sql_columns(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that the result matches the DuckDB cross-check query on every column the query returns."""
    with duckdb.connect() as connection:
        path = Path(table_path(data_dir, "documents"))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view("documents")
        expected = connection.sql(crosscheck.build_statement(query_name))
        expected_rows = expected.fetchall()
        assert expected_rows
        assert_rows(result_df.select(*expected.columns), expected_rows)
