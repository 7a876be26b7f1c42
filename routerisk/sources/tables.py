"""Readers for input tables, each stored as a `<table>.parquet` file or folder in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from routerisk.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl, require_columns


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read an input table's declared columns with their declared types; fail fast if a `required` one is missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    actual_schema = dict(df.dtypes)
    require_columns(actual_schema, required, f"Table {name}")
    expected_schema = {
        column: dtype
        for column, dtype in TABLE_SCHEMAS[name].items()
        if column in actual_schema
    }
    return (
        df if actual_schema == expected_schema else cast_to_schema(df, expected_schema)
    )


def read_payments_and_routes(
    spark: SparkSession, data_dir: str, required: Iterable[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read `routed_payments`, validating its `required` columns, and the `routes` lookup table."""
    payments = read_table(spark, data_dir, "routed_payments", required)
    return payments, read_table(spark, data_dir, "routes", TABLE_SCHEMAS["routes"])


def cast_to_schema(table: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return table.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items())
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as settings or model statistics, via Arrow to avoid Python workers."""
    arrow_table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    )
    return spark.createDataFrame(arrow_table, to_ddl(schema))
