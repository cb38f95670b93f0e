"""End-to-end tests of the forecast job on CSV input: outputs, input validation and restarts."""

import shutil

import pyarrow.csv
import pytest

from shelfcast.errors import InputError
from shelfcast.models import suite
from shelfcast.plans.forecast.run import run_forecast
from shelfcast.plans.reports.demand import seasonal_totals
from shelfcast.sources.layouts import LAYOUTS
from shelfcast.statements import build_statement
from tests.awkward import make_edge_case_tables
from tests.planted import SMALL_ENSEMBLES
from tests.tables import (
    make_arrow_table,
    assert_same_table,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    run_statement,
)


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("csv")
    tables = make_edge_case_tables()
    for layout in LAYOUTS:
        table = make_arrow_table(layout.table, tables[layout.table]).select(
            layout.columns
        )
        pyarrow.csv.write_csv(
            table.rename_columns(layout.headers), input_dir / layout.file_name
        )
    return input_dir


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def files_before_restart(spark, csv_dir, output_dir):
    """Inject a failure during forest training and return the partial run's file mtimes."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(suite, "fit_forest", lambda *_: 1 / 0)
        run_forecast(spark, str(csv_dir), str(output_dir), SMALL_ENSEMBLES)
    assert not (output_dir / "forecasts").exists()
    return get_file_mtimes(output_dir)


@pytest.fixture(scope="module")
def forecasts(spark, csv_dir, output_dir, files_before_restart):
    return run_forecast(spark, str(csv_dir), str(output_dir), SMALL_ENSEMBLES)


def test_every_request_is_forecast_once(forecasts, awkward_dir):
    expected_sql = f"""SELECT request_id, shop_id, item_id, prediction AS linear_prediction
        FROM ({build_statement("linear_forecast")}) WHERE split = 'scoring'"""
    linear_df = forecasts.drop("boosted_prediction", "forest_prediction")
    assert_same_table(linear_df, run_sql(awkward_dir, expected_sql))
    assert forecasts.dropna().count() == forecasts.count()


@pytest.mark.usefixtures("forecasts")
def test_restart_preserves_completed_outputs_and_writes_missing_ones(
    output_dir, files_before_restart
):
    assert files_before_restart.items() <= get_file_mtimes(output_dir).items()
    expected = {
        "_run",
        "tables",
        "reports",
        "model_inputs",
        "models",
        "model_errors",
        "forecasts",
    }
    assert {path.name for path in output_dir.iterdir()} == expected
    assert not list(output_dir.rglob("_draft-*"))


def test_rerun_of_completed_job_is_noop(spark, csv_dir, output_dir, forecasts):
    mtimes_before = get_file_mtimes(output_dir)
    rerun_df = run_forecast(spark, str(csv_dir), str(output_dir), SMALL_ENSEMBLES)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(forecasts)
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.usefixtures("forecasts")
def test_writes_input_profiles_and_model_metrics(spark, output_dir, awkward_dir):
    summary_df = spark.read.parquet(f"{output_dir}/reports/input_summary").drop(
        "n_sales_columns"
    )
    assert_same_table(
        summary_df,
        run_statement(awkward_dir, "input_summary").drop_columns("n_sales_columns"),
    )
    assert spark.read.parquet(f"{output_dir}/reports/input_profile").count() == 13
    metrics_df = spark.read.parquet(f"{output_dir}/model_errors").dropna()
    assert collect_sorted_rows(metrics_df, "model") == [
        (name,) for name in suite.MODEL_NAMES
    ]


@pytest.mark.usefixtures("forecasts")
def test_downstream_jobs_can_read_output_tables(spark, output_dir, awkward_dir):
    totals_df = seasonal_totals(spark, f"{output_dir}/tables")
    assert_same_table(totals_df, run_statement(awkward_dir, "seasonal_totals"))


@pytest.mark.usefixtures("forecasts")
def test_reusing_output_dir_with_different_config_raises(spark, csv_dir, output_dir):
    with pytest.raises(InputError, match="other inputs or settings"):
        run_forecast(spark, str(csv_dir), str(output_dir))


# These invalid files are synthetic test data.
@pytest.mark.parametrize(
    ("shops_text", "complaint"),
    [
        (None, "missing input file .*shops.csv"),
        ("", "shops.csv lacks the column.s. shop_id, shop_name"),
        ("shop_name\nMall\n", "shops.csv lacks the column.s. shop_id"),
        ("shop_name,shop_id\nMall,4\nDock,4\n", "shops.csv repeats shop_id 4"),
    ],
)
def test_invalid_input_fails_before_writing_output(
    spark, csv_dir, tmp_path, shops_text, complaint
):
    input_dir = shutil.copytree(
        csv_dir, tmp_path / "in", ignore=shutil.ignore_patterns("shops.csv")
    )
    if shops_text is not None:
        (input_dir / "shops.csv").write_text(shops_text)
    with pytest.raises(InputError, match=complaint):
        run_forecast(spark, str(input_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
