"""Materialise intermediate results so that they are computed once and survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from routerisk.functions.expressions import aliased_exprs
from routerisk.session import get_checkpoint_dir
from routerisk.sources.folders import Folder


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint the table to the shared folder, truncating its lineage."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def checkpoint_with_metrics(
    table: DataFrame, **aggregates: str | Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the table and collect `aggregates` as observed metrics in the same pass."""
    observation = Observation()
    return (
        checkpoint(table.observe(observation, *aliased_exprs(**aggregates))),
        observation.get,
    )


def stage(table: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write the table to the shared folder as Parquet and read it back.

    Writing costs more than a checkpoint, but reading is several times faster and prunes columns. The planner
    also sees the actual size instead of an estimate, which would grow without bound across iterative joins.
    The files last as long as the temporary `folder`, or until the application ends if no folder is given.
    """
    path = (folder or Folder.scratch(table.sparkSession)).path_of(
        f"staged-{uuid.uuid4().hex}"
    )
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stage_with(
    table: DataFrame, folder: Folder | None = None, **aggregates: str | Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the table and collect `aggregates` as observed metrics in the same pass."""
    observation = Observation()
    return (
        stage(table.observe(observation, *aliased_exprs(**aggregates)), folder),
        observation.get,
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache the table for the actions inside the block. Lost partitions are recomputed from lineage."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
