"""Typed tables loaded from downloaded CSV files, with each file ingested at most once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns
from shelfcast.operators.lookup import Lookup, shuffle_join
from shelfcast.session import run_concurrently
from shelfcast.sinks.scratch import materialize
from shelfcast.sinks.versions import KeyedTable, Versions
from shelfcast.sources.deliveries import filter_by_kind, split_records, cast_records
from shelfcast.sources.layouts import Layout

# SQL expressions for the key used to deduplicate files.
FILE_ID_KEY = "string(file_id)"
CONTENT_HASH_KEY = "sha2(coalesce(csv_text, ''), 256)"

FILES_SCHEMA = "identity STRING, file_id BIGINT"
LINEAGE_SCHEMA = (
    "file_id BIGINT, file_kind STRING, fetched_at TIMESTAMP_NTZ, record_no INT"
)
QUARANTINE = "quarantine"


class DeliveryStore:
    """Stores one table per file kind, a quarantine table and an index of ingested files.

    Each load parses its files once and appends to all of these in one atomic commit, so it is safe
    to retry or interrupt at any point.
    """

    def __init__(
        self, folder: Location, layouts: Sequence[Layout], identity: str = FILE_ID_KEY
    ) -> None:
        self.loads = Versions(folder / "loads")
        # Compacted index of ingested files, backfilled from the loads after an interruption.
        self._taken = KeyedTable(folder / "taken", (), FILES_SCHEMA)
        self._layouts = layouts
        self._identity = identity

    def load(self, files_df: DataFrame) -> None:
        """Ingest the files that have not been loaded yet."""
        candidates_df = filter_by_kind(files_df, self._layouts)
        # Reduce files to their deduplication key first to avoid shuffling the CSV text.
        deduplicated_df = aggregate(
            with_columns(candidates_df, identity=self._identity),
            ["identity"],
            file_id="min(file_id)",
        )
        new_files_df = self._unseen(Lookup.computed(deduplicated_df, "identity"))
        n_new_files = new_files_df.count()
        if not n_new_files:
            return
        new_ids = Lookup.computed(
            new_files_df.select("file_id"), "file_id", max_rows=n_new_files
        )
        records_df = self._routed(new_ids.attach(candidates_df, "semi"))

        def write_load(staging_dir: Location) -> None:
            run_concurrently(
                staging_dir.spark,
                lambda: records_df.write.parquet(
                    (staging_dir / "records").path, partitionBy="table"
                ),
                lambda: new_files_df.write.parquet((staging_dir / "files").path),
            )

        version = self.loads.next_number()
        self.loads.at(version).publish(write_load)
        self._taken.merge(version, new_files_df)

    def files(self) -> DataFrame:
        """Return all files ingested so far, including invalid ones."""
        for version in range(self._taken.next_version(), self.loads.next_number()):
            files_df = self.loads.scan(FILES_SCHEMA, [self.loads.at(version) / "files"])
            self._taken.merge(version, files_df)
        return self._taken.read()

    def table(self, layout: Layout) -> DataFrame:
        """Return the accepted records of one file kind, with their source file and position."""
        return self._scan(
            f"records/table={layout.kind}", f"{LINEAGE_SCHEMA}, {layout.schema}"
        )

    def quarantine(self) -> DataFrame:
        """Return rejected records with raw text and reason; rejected files lack a ``record_no``."""
        schema = f"{LINEAGE_SCHEMA}, record STRING, reason STRING"
        return self._scan(f"records/table={QUARANTINE}", schema)

    def _unseen(self, candidates: Lookup) -> DataFrame:
        """Return the candidates not yet ingested. The file index is scanned but not shuffled."""
        if not self.loads.next_number():
            return candidates.table
        ingested_df = candidates.attach(self.files(), "semi", skewed=False)
        return materialize(
            shuffle_join(candidates.table, ingested_df, ["identity"], "anti"), "files"
        )

    def _routed(self, files_df: DataFrame) -> DataFrame:
        """Parse records and tag each with its target ``table``, dropping header-only files."""
        targets_sql = f"""CASE
            WHEN reason IS NOT NULL THEN array('{QUARANTINE}')
            WHEN record_no IS NOT NULL THEN array(file_kind)
        END"""
        records_df = cast_records(split_records(files_df), self._layouts)
        rejected_text_sql = "IF(reason IS NULL, NULL, record)"
        return with_columns(
            records_df, record=rejected_text_sql, table=f"explode({targets_sql})"
        )

    def _scan(self, subpath: str, schema: str) -> DataFrame:
        folders = (
            self.loads.at(version) / subpath
            for version in range(self.loads.next_number())
        )
        return self.loads.scan(
            schema, [folder for folder in folders if folder.exists()]
        )
