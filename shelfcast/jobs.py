"""Registry of batch and streaming jobs, keyed by name."""

from shelfcast.plans.audit import coverage, inputs
from shelfcast.plans.evaluate import errors, models, refits
from shelfcast.plans.forecast import (
    advertising,
    cycle,
    linear,
    serving,
    single_model,
    stacking,
)
from shelfcast.plans.incremental.features import feature_table_refresh
from shelfcast.plans.incremental.rollup import monthly_rollup_upsert
from shelfcast.plans.ingest import catalog, deliveries
from shelfcast.plans.prepare import model_inputs, panel, sales
from shelfcast.plans.reports import demand, features, outliers
from shelfcast.streaming.alerts import OutlierAlerts
from shelfcast.streaming.ingest import CsvIngest
from shelfcast.streaming.monitoring import ForecastErrors
from shelfcast.streaming.rollup import RollupStream
from shelfcast.streaming.scoring import RequestScoring

BATCH_JOBS = {
    job.__name__: job
    for job in (
        deliveries.csv_load_audit,
        deliveries.infer_csv_types,
        deliveries.load_sales_csv,
        deliveries.load_dimensions_csv,
        deliveries.load_requests_csv,
        catalog.catalog_upsert,
        inputs.input_profile,
        inputs.input_summary,
        inputs.table_shapes,
        inputs.table_previews,
        inputs.validate_inputs,
        inputs.late_sales_restatement,
        coverage.stage_reconciliation,
        coverage.request_coverage,
        coverage.approx_panel_size,
        sales.enrich_sales,
        sales.scope_sales,
        sales.monthly_rollup,
        sales.sorted_sales_export,
        panel.distinct_keys,
        panel.panel_grid,
        panel.dense_panel,
        panel.panel_features,
        panel.pair_lag_features,
        panel.time_split,
        model_inputs.target_means,
        model_inputs.encoded_rows,
        model_inputs.latest_records,
        model_inputs.scoring_rows,
        model_inputs.approx_median_imputation,
        model_inputs.prepare_model_inputs,
        model_inputs.minmax_scaled_features,
        demand.seasonal_totals,
        demand.category_mean_units,
        demand.shop_mean_units,
        outliers.units_box_stats,
        outliers.units_box_outliers,
        outliers.category_box_stats,
        outliers.outlier_cells,
        outliers.outlier_bound_sweep,
        outliers.approx_monthly_quantiles,
        features.imputation_report,
        features.feature_ranges_by_split,
        single_model.boosted_forecast,
        single_model.forest_forecast,
        single_model.linear_forecast,
        stacking.stacked_forecast,
        cycle.monthly_forecast_cycle,
        linear.linear_coefficients,
        linear.recursive_forecast,
        linear.holdout_month_forecast,
        linear.forecast_totals,
        serving.saved_model_scoring,
        serving.best_model_submission,
        advertising.ad_sales_regression,
        models.compare_models,
        models.boosted_early_stopping,
        models.boosted_grid_search,
        models.tree_feature_importance,
        errors.linear_errors,
        errors.baseline_errors,
        errors.errors_by_segment,
        errors.largest_forecast_misses,
        refits.rolling_backtest,
        refits.per_shop_linear_models,
        monthly_rollup_upsert,
        feature_table_refresh,
    )
}

STREAM_JOBS = {
    "csv_ingest": CsvIngest,
    "monthly_rollup": RollupStream,
    "outlier_alerts": OutlierAlerts,
    "score_requests": RequestScoring,
    "forecast_errors": ForecastErrors,
}
