"""Writes to outputs and stored tables are atomic and preserve existing data."""

import random
from types import SimpleNamespace

import pytest

from shelfcast.columns import TIME_SPLITS
from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.frames import create_literal_table
from shelfcast.session import run_concurrently
from shelfcast.sinks.outputs import OutputStore
from shelfcast.sinks.scratch import (
    CHECKPOINT_SETTING,
    WorkingTable,
    get_checkpoint_root,
    materialize,
    temporary_scratch,
)
from shelfcast.sinks.versions import KeyedTable
from tests.tables import assert_same_table, collect_sorted_rows, write_tables

SCHEMA = "id BIGINT, value BIGINT"


@pytest.fixture
def failing_rows(spark):
    return spark.range(100).selectExpr(
        "id", "IF(id = 99, raise_error('stopped'), id) AS value"
    )


def test_failed_write_leaves_no_partial_output(spark, tmp_path, failing_rows):
    (tmp_path / "notes.txt").write_text("kept")
    outputs = OutputStore(Location(spark, tmp_path))
    with pytest.raises(Exception, match="stopped"):
        outputs.table("numbers", lambda: failing_rows)
    assert Location(spark, tmp_path).names() == ["notes.txt"]
    assert collect_sorted_rows(outputs.table("numbers", lambda: spark.range(2))) == [
        (0,),
        (1,),
    ]


def test_completed_output_is_not_recomputed_or_rewritten(spark, tmp_path):
    outputs = OutputStore(Location(spark, tmp_path))
    outputs.table("numbers", lambda: spark.range(2))
    assert collect_sorted_rows(outputs.table("numbers", lambda: 1 / 0)) == [(0,), (1,)]


def test_output_partition_can_be_read_independently(spark, tmp_path):
    df = spark.range(4).selectExpr("IF(id < 3, 'train', 'holdout') AS split", "id")
    outputs = OutputStore(Location(spark, tmp_path))
    assert_same_table(
        outputs.partitioned_table("sets", lambda: df, "split", TIME_SPLITS), df
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/sets/split=holdout")
    ) == [(3,)]


def test_existing_output_dir_rejects_changed_inputs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    OutputStore.open(spark, data_dir, output_dir).table(
        "numbers", lambda: spark.range(2)
    )
    OutputStore.open(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", shops=[(1, "new")])
    with pytest.raises(InputError, match="other inputs or settings"):
        OutputStore.open(spark, data_dir, output_dir)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = checkpoint_dir.removeprefix("file:")
    assert paths and all(root in path for path in paths)


def test_temporary_scratch_removes_only_tables_written_in_context(spark):
    def files_exist(df):
        return all(Location(spark, path).exists() for path in df.inputFiles())

    existing_df = materialize(spark.range(3), "numbers")
    with temporary_scratch():
        (temporary_df,) = run_concurrently(
            spark, lambda: materialize(existing_df, "numbers")
        )
        assert files_exist(temporary_df)
    assert files_exist(existing_df) and not files_exist(temporary_df)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        Location(spark, tmp_path), ["id"], SCHEMA, part="id % 2", max_layers=3
    )
    rng, expected = random.Random(5), {}
    assert collect_sorted_rows(table.read()) == []
    for version in range(0, 16, 2):
        changes = {
            key: rng.choice([None, -1, version]) for key in rng.sample(range(9), 5)
        }
        assert table.merge(
            version, create_literal_table(spark, changes.items(), SCHEMA), "value = -1"
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    odd_keys_df = table.read(parts=[1, 7])
    assert collect_sorted_rows(odd_keys_df) == sorted(
        item for item in expected.items() if item[0] % 2
    )
    layers = {path.rpartition("/")[0] for path in odd_keys_df.inputFiles()}
    assert len(layers) <= 3 and all(layer.endswith("part=1") for layer in layers)


def test_working_table_keeps_only_latest_state(spark):
    with WorkingTable("numbers") as table:
        first_df = table.replace(spark.range(3))
        second_df = table.replace(first_df.selectExpr("id + 1 AS id"))
        assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]
        assert not Location(spark, first_df.inputFiles()[0]).exists()
    assert not Location(spark, second_df.inputFiles()[0]).exists()


def test_keyed_table_ignores_replayed_and_failed_merges(spark, tmp_path, failing_rows):
    table = KeyedTable(Location(spark, tmp_path), ["id"], SCHEMA)
    table.merge(3, create_literal_table(spark, [(1, 10)], SCHEMA), note="first")
    assert not table.merge(3, create_literal_table(spark, [(1, 20)], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.merge(4, failing_rows)
    assert (table.next_version(), table.note(), collect_sorted_rows(table.read())) == (
        4,
        "first",
        [(1, 10)],
    )
