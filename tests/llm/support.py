"""Synthetic texts and tables for the corpus tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score label word version component row place pool block host page template rank vector shingles found all n "
    "count predicted held_out matches notices kept sketch tokens"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéü"]


def generate_words(seed, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return [
        "".join(
            random.Random(rank).choices(
                _SYLLABLES, k=1 + min(rank.bit_length() // 3, 3)
            )
        )
        for rank in ranks
    ]


def generate_sentence(seed, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, plus extra columns that test for name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    return table


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return make_dataframe(spark, "documents", enumerate(texts))


def evaluate_column(spark: SparkSession, texts: list[str | None], column) -> list:
    """Evaluate a column expression on each text and return the values in input order."""
    return [
        row[1]
        for row in sorted(
            create_documents_df(spark, texts).select("doc_id", column).collect()
        )
    ]


def write_tables(path: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every table to `path` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            path / f"{table_name}.parquet",
        )
    return str(path)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        cursor = connection.execute(sql)
        assert actual_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(actual_df, cursor.fetchall())
