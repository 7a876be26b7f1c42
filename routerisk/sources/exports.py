"""Read raw payment CSV exports as numbered lines, so each file can be parsed with its own header."""

from pyspark.sql import DataFrame, SparkSession

from routerisk.functions.expressions import aliased_exprs
from routerisk.operators.lookup import attach
from routerisk.operators.ordering import running_totals
from routerisk.operators.staging import stage


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` as rows of `line_id`, `file_id`, `file_path` and `line_text`.

    `file_id` is a hash of the file path, and `line_id` is the 1-based line number within the file. Large files are
    read in parallel splits, so a line number is the position within the split plus the line count of earlier splits.
    Split boundaries can change between scans, so the lines are materialized after the first scan.
    """
    lines = stage(
        spark.read.text(path).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS read_no",
            "value AS line_text",
        )
    )
    split_stats = lines.groupBy("file_path", "block_start").agg(
        *aliased_exprs(last_read_no="max(read_no)", lines="count(*)")
    )
    split_stats = running_totals(split_stats, ["file_path"], ["block_start"], "lines")
    return attach(lines, split_stats, ["file_path", "block_start"]).selectExpr(
        "lines_running - (last_read_no - read_no) AS line_id",
        "xxhash64(file_path) AS file_id",
        "file_path",
        "line_text",
    )
