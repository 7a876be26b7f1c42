"""Helpers for running batch functions on executors, with memory bounded by the text slice size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerisk.sources.folders import Folder

# Sized so that the arrays derived from one slice roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19

# State reused across tasks on this Python worker. The key None holds the name of the function that owns the cache.
_worker_cache: dict = {}


def get_or_build_cached[T](build: Callable[..., T], argument: Hashable) -> T:
    """Return `build(argument)`, cached for as long as a reused worker keeps running the same function."""
    if build not in _worker_cache or _worker_cache[build][0] != argument:
        _worker_cache[build] = argument, build(argument)
    return _worker_cache[build][1]


def _run[T](function: Callable[..., T], argument: object) -> T:
    if _worker_cache.get(None) != function.__qualname__:
        _worker_cache.clear()
        pa.default_memory_pool().release_unused()
        _worker_cache[None] = function.__qualname__
    return function(argument)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("routerisk"), "routerisk"
        ):
            archive.writestr(name, source.read_bytes())
    folder = Folder.scratch(SparkSession.active())
    name = f"routerisk-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    context.addPyFile(folder.path_of(name))


def _iter_source_files(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of about `size` bytes each. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
) -> Column:
    """Apply `function` to `text_col` as an Arrow UDF, one slice at a time. Nulls are treated as empty strings."""
    ship_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_run(function, texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply, return_type)(
        F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    )


def map_slices(
    table: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    text_col: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` over batches containing about `size` bytes of `text_col`."""
    ship_library(table.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _run(
            function,
            (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_slices(batch[text_col], size)
            ),
        )

    return table.mapInArrow(apply, schema)


def map_groups(
    table: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow` on each group. The caller is responsible for bounding group sizes."""
    ship_library(table.sparkSession)
    return table.groupBy(*keys).applyInArrow(
        lambda group: _run(function, group), schema
    )


def repartition_round_robin(table: DataFrame, group_col: str) -> DataFrame:
    """Assign equal-sized groups, numbered from 0, to partitions round-robin to avoid hash partitioning skew."""
    return table.repartitionById(
        int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), group_col
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
