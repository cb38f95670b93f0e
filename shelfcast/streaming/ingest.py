"""Streaming ingestion of sales CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sinks.delivery_store import CONTENT_HASH_KEY, DeliveryStore
from shelfcast.sources.layouts import SALES
from shelfcast.streaming.job import StreamJob, for_each_batch


class CsvIngest(StreamJob):
    """Appends valid records from incoming sales files to a table and quarantines the rest.

    Files are deduplicated by content hash, which handles both repeated downloads and batches
    replayed after a restart.
    """

    source_table = "csv_files"

    @property
    def store(self) -> DeliveryStore:
        """The store for the sales table, the quarantine table and the index of ingested files."""
        return DeliveryStore(self.folder, [SALES], CONTENT_HASH_KEY)

    def result(self) -> DataFrame:
        return self.store.table(SALES).select(*SALES.columns)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, lambda files_df, _: self.store.load(files_df))
