"""Tests for the CLI and its config file."""

import shutil

import pytest

from shelfcast.cli import main
from shelfcast.config import DEFAULT_CONFIG, read_config
from shelfcast.errors import InputError
from shelfcast.jobs import BATCH_JOBS, STREAM_JOBS
from shelfcast.sources.tables import get_table_path


@pytest.fixture
def settings_file(tmp_path):
    def write_config(text):
        path = tmp_path / "settings.toml"
        path.write_text(text)
        return path

    return write_config


def test_config_overrides_only_specified_keys(settings_file):
    config = read_config(settings_file("lags = [1, 2, 3, 6]\n[forest]\ntrees = 5\n"))
    assert (config.lags, config.forest.trees) == ((1, 2, 3, 6), 5)
    assert (config.forest.max_depth, config.boosted) == (8, DEFAULT_CONFIG.boosted)


# These configs are deliberately invalid.
@pytest.mark.parametrize(
    "text",
    [
        "[forest]\ntress = 5",
        "[wood]\ntrees = 5",
        "lags = [0]",
        "[calendar]\nholdout_month = 2",
        "[",
    ],
)
def test_rejects_invalid_config(settings_file, text):
    with pytest.raises(InputError, match="cannot use the settings"):
        read_config(settings_file(text))


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(BATCH_JOBS) + len(
        STREAM_JOBS
    )


def test_job_applies_config_and_writes_output(
    spark, planted_dir, tmp_path, settings_file
):
    config_path = settings_file("[bounds]\nmax_units = 12")
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "job",
                "outlier_cells",
                planted_dir,
                output_dir,
                "--config",
                str(config_path),
            ]
        )
        == 0
    )
    outliers_df = spark.read.parquet(f"{output_dir}/outlier_cells")
    assert {row.item_cnt for row in outliers_df.collect()} == {13}


@pytest.mark.usefixtures("spark")
def test_stream_processes_available_files_and_prints_result(
    awkward_dir, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(get_table_path(awkward_dir, "csv_files"), landing_dir)
    assert (
        main(
            [
                "stream",
                "csv_ingest",
                awkward_dir,
                str(landing_dir),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "Jan 2, 2013" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_input_error_prints_one_line_and_returns_exit_code_2(tmp_path, capsys):
    assert main(["run", str(tmp_path), str(tmp_path / "out")]) == 2
    assert (
        capsys.readouterr().err
        == f"shelfcast: missing input file {tmp_path}/sales_train.csv\n"
    )
