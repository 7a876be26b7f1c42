"""Base class for incremental jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from routerisk.sources.folders import Folder


class IncrementalJob(ABC):
    """Updates tables in `folder` from a stream. Restarting with the same folder resumes from the checkpoint.

    Spark replays the last micro-batch after an interruption, so `process` must be idempotent.
    """

    # The input table that defines the stream's schema, and the columns the job reads from it.
    source: str
    columns: Sequence[str]

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query in the background, passing any `trigger_options` to `DataStreamWriter.trigger`."""
        writer = (
            self.transform(stream.select(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder.path_of("progress"))
            .foreachBatch(self.process)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def quarantine(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Write a batch's invalid rows to quarantine. A replayed batch overwrites its previous output."""
        self.folder.write_table(f"quarantine/batch={batch_id}", rejected_df)
