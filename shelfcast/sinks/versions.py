"""Versioned Parquet tables with atomic commits.

Each commit is versioned by the load or micro-batch that produced it. Rewriting a version is a
no-op, so replays after an interruption are idempotent. Only one job may write at a time.
"""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.folders import Location
from shelfcast.frames import with_columns, create_literal_table, union_all
from shelfcast.operators.lookup import Lookup

STATE_FILE = "_state.json"


class Versions:
    """Atomically published version folders, numbered consecutively from 0."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._n_known: int | None = None

    def at(self, version: int) -> Location:
        """Return the folder for a version, whether or not it exists yet."""
        return self.folder / f"{version:08d}"

    def next_number(self) -> int:
        """Return the next version number, listing the folder once and then probing by name."""
        if self._n_known is None:
            self._n_known = max(map(int, self.folder.names()), default=-1) + 1
        while self.at(self._n_known).exists():
            self._n_known += 1
        return self._n_known

    def append(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as the given version, unless that version already exists."""
        self.at(version).publish(lambda staging_dir: df.write.parquet(staging_dir.path))

    def scan(self, schema: str, folders: Iterable[Location] | None = None) -> DataFrame:
        """Read ``folders`` (all versions by default) as a single DataFrame."""
        if folders is None:
            folders = map(self.at, range(self.next_number()))
        spark = self.folder.spark
        paths = [folder.path for folder in folders]
        if not paths:
            return create_literal_table(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with upserts and deletes by non-null key; append-only without keys.

    It is partitioned by ``part``, a low-cardinality integer SQL expression derived from the key, so
    readers can prune partitions. A merge writes only the changed rows, as a new delta layer in each
    affected partition. When a partition reaches ``max_layers``, its newer layers are compacted into
    one, which bounds the number of files to read regardless of the number of merges.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        schema: str,
        part: str = "0",
        max_layers: int = 8,
    ) -> None:
        self.keys = list(keys)
        self._stored_schema = f"{schema}, is_deleted BOOLEAN, version BIGINT"
        self._steps = Versions(folder / "changes")
        self._part = part
        self._max_layers = max_layers

    def next_version(self) -> int:
        """Return the lowest version the next merge may use, or 0 before the first merge."""
        return self._state()["version"] + 1

    def note(self) -> Any:
        """Return the metadata recorded by the latest merge."""
        return self._state()["note"]

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        return [
            row.part
            for row in df.selectExpr(f"{self._part} AS part").distinct().collect()
        ]

    def merge(
        self, version: int, df: DataFrame, delete_where: str = "false", note: Any = None
    ) -> bool:
        """Upsert ``df`` (at most one row per key), deleting keys whose row matches ``delete_where``.

        Return False without making changes if the table has already reached ``version``.
        """
        state = self._state()
        commit_id = self._steps.next_number()
        if version <= state["version"]:
            return False
        layers = state["layers"]

        def add_layer(staging_dir: Location, name: str, layer_df: DataFrame) -> None:
            with_columns(layer_df, part=self._part).write.parquet(
                (staging_dir / name).path, partitionBy="part"
            )
            for folder in (staging_dir / name).names():
                layers.setdefault(folder.removeprefix("part="), []).append(
                    [commit_id, name]
                )

        def write_commit(staging_dir: Location) -> None:
            parts_to_compact = [
                part for part in layers if len(layers[part]) >= self._max_layers
            ]
            if folders_to_compact := [
                folder
                for part in parts_to_compact
                for folder in self._pop_newer(layers, part)
            ]:
                add_layer(
                    staging_dir, "folded", self._newest(self._scan(folders_to_compact))
                )
            changes_df = with_columns(
                df, is_deleted=f"({delete_where}) IS TRUE", version=f"{version}L"
            )
            add_layer(staging_dir, "rows", changes_df)
            (staging_dir / STATE_FILE).write_json(
                {"version": version, "note": note, "layers": layers}
            )

        return self._steps.at(commit_id).publish(write_commit)

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Return a snapshot of all or the given partitions that stays valid after later merges."""
        layers = self._state()["layers"]
        selected_parts = (
            layers.keys() if parts is None else layers.keys() & set(map(str, parts))
        )
        partition_folders = [
            self._folders(part, layers[part]) for part in selected_parts
        ]
        if not self.keys:
            df = self._scan(
                [folder for folders in partition_folders for folder in folders]
            )
        else:
            df = self._scan([folders[0] for folders in partition_folders])
            if delta_folders := [
                folder for folders in partition_folders for folder in folders[1:]
            ]:
                changes_df = self._scan(delta_folders)
                changed_keys = Lookup.stored(changes_df.select(*self.keys), *self.keys)
                unchanged_df = changed_keys.attach(df, "anti", skewed=False)
                df = union_all([self._newest(changes_df), unchanged_df])
        return df.filter("NOT is_deleted").drop("is_deleted", "version")

    def _state(self) -> dict[str, Any]:
        if n_commits := self._steps.next_number():
            return (self._steps.at(n_commits - 1) / STATE_FILE).read_json()
        return {"version": -1, "note": None, "layers": {}}

    def _pop_newer(self, layers: dict[str, list], part: str) -> list[Location]:
        """Pop the two newest layers, then older ones while no larger than the total popped."""
        folders = self._folders(part, layers[part])
        sizes = [folder.fingerprint()["bytes"] for folder in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        del layers[part][start:]
        return folders[start:]

    def _folders(self, part: str, layers: list) -> list[Location]:
        return [
            self._steps.at(commit_id) / f"{name}/part={part}"
            for commit_id, name in layers
        ]

    def _scan(self, folders: list[Location]) -> DataFrame:
        return self._steps.scan(self._stored_schema, folders)

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY version DESC)"
        return with_columns(df, age=rank_sql).filter("age = 1").drop("age")
