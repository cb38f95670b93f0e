"""Base class and helpers for streaming jobs: explicit-schema sources, checkpoints and results."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.folders import Location
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import defaults_applied
from shelfcast.sinks.scratch import temporary_scratch
from shelfcast.sources.tables import SCHEMAS

# State is never evicted, so keep it off-heap in RocksDB and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark skips files more than a week older than the newest file it has read.
MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table's Parquet files from the landing directory, oldest first."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[table]).parquet(landing_dir)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in a single folder.

    Restarting a job with the same folder resumes from its checkpoint. No job sets a watermark,
    because sales can arrive months late and none may be dropped.
    """

    source_table: ClassVar[str]

    def __init__(self, folder: Location, prepared: PreparationPipeline) -> None:
        self.folder = folder
        self.prepared = prepared

    @classmethod
    def create(
        cls, folder: Location, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
    ) -> Self:
        """Create a job whose static inputs, such as its scope or model, come from ``data_dir``."""
        return cls(
            folder,
            PreparationPipeline.read(
                folder.spark, data_dir, config, config.linear.features
            ),
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``.

        By default, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).trigger(**trigger)
        with defaults_applied(self.folder.spark, STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", (self.folder / "checkpoint").path
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch's new or updated rows to ``process_batch``.

    Scratch tables are dropped after each batch, so data shared across batches must be built first.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
