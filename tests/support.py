"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from routerisk.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with nulls."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(path: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write every input table as Parquet under `path` and return the path. Omitted tables are empty."""
    path.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows_by_table.get(table_name, [])),
            path / f"{table_name}.parquet",
        )
    return str(path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_payment(txn_id: int, **overrides) -> dict:
    """Build a routed payment record from default values and the given column overrides."""
    defaults = {
        "step": 10,
        "type": "PAYMENT",
        "amount": 100.0,
        "name_orig": "C1",
        "name_dest": "M1",
        "route_id": "A",
        "provider_id": "P1",
        "timed_out": False,
        "failure_risk": "Low",
        "received_at": datetime(2025, 3, 1, 10, 30),
    }
    return {"txn_id": txn_id, **defaults, **overrides}


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance=1e-9,
):
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def assert_matches_distribution(counts: Mapping, probabilities: Mapping) -> None:
    """Assert that counts are within five standard deviations of expectation and no zero-probability outcome occurs."""
    total = sum(counts.values())
    assert set(counts) <= {
        outcome for outcome, probability in probabilities.items() if probability
    }
    for outcome, probability in probabilities.items():
        assert (
            abs(counts.get(outcome, 0) - total * probability)
            <= 5 * math.sqrt(total * probability) + 5
        ), outcome


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{round(value, 9) + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    return (math.isnan(a) and math.isnan(b)) or math.isclose(
        a, b, rel_tol=tolerance, abs_tol=tolerance
    )
