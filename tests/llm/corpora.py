"""Helpers for small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Temporary column names used internally by the operators.
INTERNAL_COLUMN_NAMES = (
    "_key _copy _found _fields _plan _parsed _right_lang _right_source a b count key name node "
    "position mask pattern document start block tokens domain budget plan fold draw part"
).split()


def make_texts_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def make_vectors_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*INTERNAL_COLUMN_NAMES, "odd.name", *extra_cols)
        }
    )


def assert_clashing_columns_kept(df: DataFrame) -> None:
    rows = df.collect()
    assert {
        row[name] for row in rows for name in (*INTERNAL_COLUMN_NAMES, "odd.name")
    } == {"mine"}


def random_words(seed: int, count: int, vocab_size: int = 10**9) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_sql(
    actual: DataFrame, query: str, data_dir: str, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        assert_same_table(actual.toArrow(), connection.sql(query).to_arrow_table())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
