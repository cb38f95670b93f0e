"""Manage the output folder of a single run."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.session import map_concurrently
from shelfcast.sinks.scratch import new_scratch_folder

logger = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
MANIFEST_FOLDER = "_run"
MANIFEST_FILE = "manifest.json"

# RFC 4180, with text preserved verbatim.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Location:
    """Return ``output_dir`` if given, otherwise a new folder in the shared scratch space."""
    return (
        Location(spark, output_dir)
        if output_dir
        else new_scratch_folder(spark, job_name)
    )


class OutputStore:
    """Stores named outputs, each of which is published atomically.

    An existing output is complete and is never recomputed or overwritten, so restarting an
    interrupted run resumes it.
    """

    def __init__(
        self, folder: Location, manifest: Mapping[str, object] | None = None
    ) -> None:
        self.folder = folder
        self._manifest = json.loads(json.dumps(manifest))
        self._claiming = threading.Lock()
        manifest_path = folder / MANIFEST_FOLDER / MANIFEST_FILE
        if (
            manifest
            and manifest_path.exists()
            and manifest_path.read_json() != self._manifest
        ):
            raise InputError(
                f"{folder} holds a run with other inputs or settings; use a new one"
            )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        config: ForecastConfig = DEFAULT_CONFIG,
        **settings: object,
    ) -> OutputStore:
        """Start a run or resume it. A folder begun with other inputs or settings is refused."""
        if not output_dir:
            return cls(new_scratch_folder(spark, "outputs"))
        input_path = Location(spark, input_dir)
        table_names = [
            name for name in input_path.names() if name.endswith((".csv", ".parquet"))
        ]
        manifest = {
            "inputs": {name: (input_path / name).fingerprint() for name in table_names},
            "config": asdict(config),
            **settings,
        }
        return cls(Location(spark, output_dir), manifest)

    def publish(self, name: str, write_fn: Callable[[Location], object]) -> Location:
        """Write an output folder with ``write_fn``, unless it already exists."""
        if self._manifest:
            with self._claiming:
                manifest_dir = self.folder / MANIFEST_FOLDER
                manifest_dir.publish(
                    lambda staging_dir: (staging_dir / MANIFEST_FILE).write_json(
                        self._manifest
                    )
                )
        target = self.folder / name
        is_new = target.publish(write_fn)
        logger.info("%s %s", "wrote" if is_new else "kept", target)
        return target

    def has(self, name: str) -> bool:
        """Return whether an output has been published."""
        return (self.folder / name).exists()

    def table(self, name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Publish a Parquet table and return a DataFrame that reads it."""
        return self._parquet(
            name, compute_fn, lambda df, staging_dir: df.write.parquet(staging_dir.path)
        )

    def partitioned_table(
        self,
        name: str,
        compute_fn: Callable[[], DataFrame],
        column: str,
        values: Iterable[str],
    ) -> DataFrame:
        """Publish a table with an independently readable partition for each of ``values``.

        Each partition is written by a separate job to avoid the sort of all rows that
        ``partitionBy`` would require.
        """

        def write_partitions(df: DataFrame, staging_dir: Location) -> None:
            def write_partition(value: str) -> None:
                partition_df = df.filter(f"{column} = '{value}'").drop(column)
                partition_df.write.parquet((staging_dir / f"{column}={value}").path)

            map_concurrently(staging_dir.spark, values, write_partition)

        return self._parquet(name, compute_fn, write_partitions)

    def csv(self, name: str, df: DataFrame) -> Location:
        """Publish a folder of CSV files, each with a header."""
        return self.publish(
            name,
            lambda staging_dir: df.write.options(**CSV_OPTIONS).csv(staging_dir.path),
        )

    def _parquet(
        self,
        name: str,
        compute_fn: Callable[[], DataFrame],
        write_fn: Callable[[DataFrame, Location], None],
    ) -> DataFrame:
        def write_with_schema(staging_dir: Location) -> None:
            df = compute_fn()
            write_fn(df, staging_dir)
            (staging_dir / SCHEMA_FILE).write_json(df.schema.jsonValue())

        target = self.publish(name, write_with_schema)
        schema = StructType.fromJson((target / SCHEMA_FILE).read_json())
        quoted_names = (f"`{name.replace('`', '``')}`" for name in schema.names)
        return (
            target.spark.read.schema(schema).parquet(target.path).select(*quoted_names)
        )
