"""Streaming sources for input tables: a live landing folder, or a stored table replayed in micro-batches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routerisk.sources.folders import Folder, fingerprint_files
from routerisk.sources.schemas import TABLE_SCHEMAS, to_ddl
from routerisk.sources.tables import read_table, table_path

REPLAY_BATCHES = 3

_MIN_ROWS_PER_TASK = 20_000

# By default Spark ignores files a week older than the newest one, which can skip late-arriving files.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    job_folder: Folder,
    max_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay `columns` of a stored table in up to `max_batches` micro-batches for the job in `job_folder`.

    A directory is streamed in place regardless of its file count, so each run picks up new files. A single-file
    table cannot grow and is split into batches once. A job is pinned to its original source: a different table
    or a rewritten single file raises a `ValueError`.
    """
    spark = job_folder.spark
    path = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name, required=columns).select(*columns)
    is_single_file = Folder(spark, path).is_file()
    source_metadata = (
        fingerprint_files(spark, path) if is_single_file else {"path": path}
    )
    metadata_file = f"{table_name}_source.json"
    if not job_folder.has(metadata_file):
        if is_single_file:
            _write_replay_files(df, job_folder / f"{table_name}_feed", max_batches)
        job_folder.commit(metadata_file, source_metadata)
    elif job_folder.read_json(metadata_file) != source_metadata:
        raise ValueError(
            f"{job_folder.path} follows another input than {path} is now. Give it a new output folder."
        )

    feed_path = job_folder.path_of(f"{table_name}_feed") if is_single_file else path
    n_files = len(spark.read.schema(df.schema).parquet(feed_path).inputFiles())
    return read_parquet_stream(
        spark, feed_path, table_name, math.ceil(n_files / max_batches)
    ).select(*columns)


def _write_replay_files(table: DataFrame, feed_folder: Folder, n_batches: int) -> None:
    """Write at least one file per batch, and enough to use all cores if the table is large."""
    n_rows = table.count()
    parallelism = feed_folder.spark.sparkContext.defaultParallelism
    files_per_batch = min(
        max(n_rows // (n_batches * _MIN_ROWS_PER_TASK), 1), parallelism
    )
    rows_per_file = math.ceil(n_rows / (n_batches * files_per_batch))
    table.write.option("maxRecordsPerFile", rows_per_file).mode("overwrite").parquet(
        feed_folder.path
    )
