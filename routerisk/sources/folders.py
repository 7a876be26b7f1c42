"""Output folders on any Hadoop-compatible file system."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from routerisk.session import get_checkpoint_dir

log = logging.getLogger(__name__)


class Folder:
    """A folder that holds a job's tables and reports.

    All writes go to named entries inside the folder. The folder itself and any unrelated user
    files in it are never overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, path: str | None, job_name: str) -> Self:
        """Return the folder at `path`, defaulting to a new folder under the checkpoint directory."""
        return cls(
            spark, path or f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "OwnFolder":
        """Create a scratch folder under the checkpoint directory, deleted on application exit."""
        folder = OwnFolder(cls(spark, get_checkpoint_dir(spark)), "scratch")
        folder.remove_at_exit()
        return folder

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["Folder"]:
        """Yield a temporary folder under the checkpoint directory, deleted on context exit."""
        folder = cls.scratch(spark)
        try:
            yield folder
        finally:
            folder.remove()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        fs, path = self._locate("")
        return fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._locate("")
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def write_table(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite a Parquet table, then read it back."""
        table.write.mode("overwrite").parquet(self.path_of(name))
        log.info("Wrote %s", self.path_of(name))
        return self.spark.read.schema(table.schema).parquet(self.path_of(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(self.path_of(name))

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's metrics and write them to `<name>.json`."""
        log.info("%s: %s", name, metrics)
        self.write_text(f"{name}.json", json.dumps(metrics, indent=2))

    def commit(self, name: str, content: Any) -> None:
        """Atomically create a JSON file, raising `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, json.dumps(content, indent=2))
        fs, target = self._locate(name)
        if fs.exists(target) or not fs.rename(self._locate(temp_name)[1], target):
            raise FileExistsError(
                f"Another writer has already committed {self.path_of(name)}"
            )

    def read_json(self, name: str) -> Any:
        """Read a JSON file written by `report` or `commit`."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        fs, path = self._locate(name)
        stream = fs.create(path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _locate(self, name: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path_of(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A uniquely named, library-managed subfolder. This is the only kind of folder the library deletes."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent.path_of(self.name))

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._locate("")
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion on application exit."""
        fs, path = self._locate("")
        fs.mkdirs(path)
        fs.deleteOnExit(path)


def fingerprint_files(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return a metadata-only fingerprint that changes when a file under `path` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    checksum_expr = "bit_xor(xxhash64(path, length, modificationTime)) AS checksum"
    file_stats = files.selectExpr(
        "count(*) AS n_files", "sum(length) AS n_bytes", checksum_expr
    ).first()
    return {"path": str(path).rstrip("/"), **file_stats.asDict()}
