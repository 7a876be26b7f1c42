"""CSV readers and writers that round-trip values losslessly."""

import logging

from pyspark.sql import DataFrame, SparkSession

from routerisk.sources.folders import Folder
from routerisk.sources.schemas import (
    FORECAST_SCHEMA,
    FORECAST_HEADERS,
    Schema,
    to_ddl,
    require_columns,
)

log = logging.getLogger(__name__)

# Multiline CSV files are not splittable, so file size determines the size of a read task.
_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": _ROWS_PER_FILE,
}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    # By default Spark reads both an empty field and "" as null. With a sentinel of Unicode noncharacters,
    # only the empty field is null.
    "nullValue": chr(0xFFFF) * 2,
}

_FORECAST_CSV_SCHEMA = {
    FORECAST_HEADERS[column]: dtype for column, dtype in FORECAST_SCHEMA.items()
}


def write_csv(table: DataFrame, folder: Folder, name: str, schema: Schema) -> DataFrame:
    """Overwrite a CSV table with the columns in `schema`, then read it back with that schema."""
    writer = table.select(*(f"`{column}`" for column in schema)).write.options(
        **_WRITE_OPTIONS
    )
    writer.mode("overwrite").csv(folder.path_of(name))
    log.info("Wrote %s", folder.path_of(name))
    return read_written_csv(folder, name, schema)


def read_written_csv(folder: Folder, name: str, schema: Schema) -> DataFrame:
    """Read a table written by `write_csv`, failing on mismatched headers or malformed rows."""
    return (
        folder.spark.read.schema(to_ddl(schema))
        .options(**_READ_OPTIONS, lineSep="\n")
        .csv(folder.path_of(name))
    )


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read external CSV files by header name, ignoring column order and extra columns.

    All files under `path` must have the same header. Raises a `ValueError` listing any missing columns.
    """
    headers = spark.read.options(**_READ_OPTIONS).csv(path).columns
    require_columns(headers, schema, f"CSV input {path}")
    # Spark normalizes line breaks inside values unless the line separator is set explicitly.
    has_lf_endings = (
        spark.read.options(**_READ_OPTIONS, lineSep="\n").csv(path).columns == headers
    )
    reader = spark.read.options(
        **_READ_OPTIONS, **({"lineSep": "\n"} if has_lf_endings else {})
    )
    df = reader.schema(
        to_ddl({header: schema.get(header, "string") for header in headers})
    ).csv(path)
    return df.select(*(f"`{column}`" for column in schema))


def write_forecast_csv(forecast: DataFrame, folder: Folder, name: str) -> str:
    """Overwrite a forecast CSV using the dashboard's headers and return its path."""
    require_columns(forecast.columns, FORECAST_SCHEMA, "The forecast")
    write_csv(
        forecast.select(*FORECAST_SCHEMA).toDF(*_FORECAST_CSV_SCHEMA),
        folder,
        name,
        _FORECAST_CSV_SCHEMA,
    )
    return folder.path_of(name)


def read_forecast_csv(
    spark: SparkSession, path: str, keep_empty_text: bool = False
) -> DataFrame:
    """Read a forecast CSV with internal column names, converting NaN and (by default) empty strings to null."""
    null_templates = {
        "double": "nanvl({0}, NULL)",
        "string": "{0}" if keep_empty_text else "nullif({0}, '')",
    }
    exprs = (
        f"{null_templates.get(dtype, '{0}').format(name)} AS {name}"
        for name, dtype in FORECAST_SCHEMA.items()
    )
    return (
        read_csv(spark, path, _FORECAST_CSV_SCHEMA)
        .toDF(*FORECAST_SCHEMA)
        .selectExpr(*exprs)
    )
