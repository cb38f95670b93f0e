"""End-to-end monthly job that ingests six CSV files and forecasts every request."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import REQUEST_COLUMNS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.models.suite import TrainingSuite, predict_all
from shelfcast.operators import reports
from shelfcast.operators.profiling import require_unique, profile_schemas
from shelfcast.plans.audit.inputs import PROFILED_TABLES, summarize_inputs
from shelfcast.plans.prepare.model_inputs import write_model_inputs
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import run_concurrently, map_concurrently
from shelfcast.sinks.outputs import OutputStore
from shelfcast.sources.csv_files import scan_csv
from shelfcast.sources.layouts import LAYOUTS, Layout
from shelfcast.sources.tables import ForecastInputs, get_table_path


def run_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Read the six CSV files in ``input_dir`` and forecast every request with all three models.

    Writes ``tables`` (the inputs as Parquet, for use by other jobs), ``reports``, ``model_inputs``,
    ``models``, ``model_errors`` and ``forecasts`` to ``output_dir``. Each step reads the previous
    step's output, so an interrupted run resumes from its first incomplete output.

    Raises ``InputError`` for a missing file, a missing column or a duplicate ID.
    """
    outputs = OutputStore.open(spark, input_dir, output_dir, config)
    tables = _load_tables(spark, input_dir, outputs)
    inputs = ForecastInputs(
        tables["daily_sales"], tables["item_catalog"], tables["forecast_requests"]
    )
    pipeline = PreparationPipeline(inputs, config)
    report_writers = (
        partial(outputs.table, f"reports/{name}", build_report)
        for name, build_report in _get_report_builders(tables, pipeline).items()
    )
    forecasts, *_ = run_concurrently(
        spark, lambda: _write_forecasts(pipeline, outputs), *report_writers
    )
    return forecasts


def _load_tables(
    spark: SparkSession, input_dir: str, outputs: OutputStore
) -> dict[str, DataFrame]:
    """Ingest the CSV files, validating all pending files before any write to fail fast."""

    def read_and_validate(layout: Layout) -> DataFrame:
        table = scan_csv(spark, f"{input_dir}/{layout.file_name}", layout)
        if layout.key:
            require_unique(table, layout.key, layout.file_name)
        return table

    def write_table(layout: Layout) -> DataFrame:
        return outputs.table(table_paths[layout], lambda: validated[layout])

    table_paths = {layout: get_table_path("tables", layout.table) for layout in LAYOUTS}
    pending = [layout for layout in LAYOUTS if not outputs.has(table_paths[layout])]
    validated = map_concurrently(spark, pending, read_and_validate)
    return {
        layout.table: table
        for layout, table in map_concurrently(spark, LAYOUTS, write_table).items()
    }


def _get_report_builders(
    tables: Mapping[str, DataFrame], pipeline: PreparationPipeline
) -> dict[str, Callable[[], DataFrame]]:
    calendar = pipeline.config.calendar
    categories = tables["item_categories"]

    def compute_mean_units_by(group_column: str) -> DataFrame:
        return reports.compute_mean_units(pipeline.weighted_panel, group_column)

    return {
        "input_profile": lambda: profile_schemas(
            {name: tables[name] for name in PROFILED_TABLES}
        ),
        "input_summary": lambda: summarize_inputs(
            pipeline.inputs, categories, pipeline.scope
        ),
        "seasonal_totals": lambda: reports.seasonal_totals(pipeline.monthly, calendar),
        "category_mean_units": lambda: compute_mean_units_by("item_category_id"),
        "shop_mean_units": lambda: compute_mean_units_by("shop_id"),
        "units_box_stats": lambda: reports.compute_boxplot_stats(
            pipeline.weighted_panel, weight="n_cells"
        ),
    }


def _write_forecasts(pipeline: PreparationPipeline, outputs: OutputStore) -> DataFrame:
    model_inputs = write_model_inputs(pipeline, outputs)
    labelled = model_inputs.filter("split <> 'scoring'")
    scoring = model_inputs.filter("split = 'scoring'")
    suite = TrainingSuite(pipeline.spark, lambda: labelled, pipeline.config, outputs)
    outputs.table("model_errors", suite.errors)
    return outputs.table(
        "forecasts", lambda: predict_all(suite.models(), scoring, REQUEST_COLUMNS)
    )
