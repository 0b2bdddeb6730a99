"""Small synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationlake.plans.index import Query, plain_sql
from tests.support import assert_same_rows

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "version position salt name size digest rank score document whole lines dropped copies "
    "features label shard secrets length original group_size a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "x",
    " leading and trailing  ",
    "ends in one space ",
    "Tabs\tand\x0bvertical\x0cspace\r\nhere",
    "ÉCOLE école İstanbul \N{KELVIN SIGN} ſ",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE} wide\x85 next ▁ ▁▁ low",
    "日本語 のテキスト 😀 emoji \x00 nul",
    "it's <|endoftext|> and</s> <s> <unk> 'll 12 345",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, adding conflicting column names."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    docs = spark.createDataFrame(table, "doc_id bigint, text string, source string")
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few stop words."""
    words = [
        (
            rng.choice(["the", "of", "and", "a", "in"])
            if rng.random() < 0.3
            else "".join(
                rng.choices(["ba", "ren", "ti", "so", "mul", "ek", "da", "vi"], k=3)
            )
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def read_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_matches_sql(spark: SparkSession, folder: str, query: Query) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(plain_sql(query)).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
