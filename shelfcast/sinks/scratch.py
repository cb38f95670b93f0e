"""Intermediate tables in the cluster's shared checkpoint folder."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_root_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[Location]] = ContextVar("written_in_block")


def get_checkpoint_root(spark: SparkSession) -> Location:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It gets a temporary folder, which is removed
    when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_root_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return Location(spark, configured_dir or sc.getCheckpointDir()) / sc.applicationId


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path in the checkpoint folder."""
    return get_checkpoint_root(spark) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within this context.

    DataFrames that depend on those tables must not be used afterwards.
    """
    scratch_paths: list[Location] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            folder.discard()


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, and downstream steps read only the columns
    and row groups that they need.
    """
    folder = new_scratch_folder(frame.sparkSession, purpose)
    _scoped_scratch_paths.get([]).append(folder)
    frame.write.parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


class WorkingTable(AbstractContextManager):
    """A scratch table that is replaced on each iteration; only its latest version is retained."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._written: list[Location] = []

    def replace(self, frame: DataFrame, rows_per_file: int | None = None) -> DataFrame:
        """Write ``frame``, which may be derived from the previous version, and read it back."""
        folder = new_scratch_folder(frame.sparkSession, self._purpose)
        self._written.append(folder)
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        frame.write.options(**options).parquet(folder.path)
        while len(self._written) > 1:
            self._written.pop(0).discard()
        return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)

    def __exit__(self, *_: object) -> None:
        while self._written:
            self._written.pop().discard()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
