"""Each job fits its forest once, with one pass per depth level regardless of tree count."""

from dataclasses import replace

import pyarrow.csv
import pytest

from shelfcast import BoostedSettings, ForestSettings
from shelfcast.models import forest_trees
from shelfcast.plans.evaluate.models import compare_models, tree_feature_importance
from shelfcast.plans.forecast.run import run_forecast
from shelfcast.plans.forecast.serving import saved_model_scoring
from shelfcast.plans.forecast.stacking import stacked_forecast
from shelfcast.sources.layouts import LAYOUTS
from tests.awkward import make_edge_case_tables
from tests.planted import SMALL_ENSEMBLES
from tests.tables import make_arrow_table

MANY_TREES = replace(
    SMALL_ENSEMBLES,
    boosted=BoostedSettings(max_rounds=1, max_depth=1),
    forest=ForestSettings(trees=60, max_depth=2),
)


@pytest.fixture
def passes(monkeypatch):
    """Record the node depths processed in each pass over the forest's training data."""
    depths = []
    original_partial_sums = forest_trees._partial_sums

    def partial_sums_spy(blocks, bins, draws, forest, leaves, n_bins):
        depths.append({forest.nodes[leaf].depth for leaf in leaves})
        return original_partial_sums(blocks, bins, draws, forest, leaves, n_bins)

    monkeypatch.setattr(forest_trees, "_partial_sums", partial_sums_spy)
    return depths


def test_compare_models_uses_one_pass_per_level(spark, planted_dir, passes):
    metrics = compare_models(spark, planted_dir, MANY_TREES).collect()
    assert [row.validation_rmse > 0 for row in metrics] == [True] * 3
    assert passes == [{0}, {1}]


def test_stacked_forecast_uses_one_pass_per_level(spark, planted_dir, passes):
    forecasts_df = stacked_forecast(spark, planted_dir, config=MANY_TREES)
    assert not forecasts_df.filter("prediction IS NOT NULL").isEmpty()
    assert passes == [{0}, {1}]


def test_feature_importance_uses_one_pass_per_level(spark, planted_dir, passes):
    importance_df = tree_feature_importance(spark, planted_dir, MANY_TREES).filter(
        "model = 'forest'"
    )
    assert sum(row.importance for row in importance_df.collect()) == pytest.approx(1)
    assert passes == [{0}, {1}]


def test_run_forecast_uses_one_pass_per_level(spark, tmp_path_factory, passes):
    input_dir = tmp_path_factory.mktemp("csv")
    tables = make_edge_case_tables()
    for layout in LAYOUTS:
        table = make_arrow_table(layout.table, tables[layout.table]).select(
            layout.columns
        )
        pyarrow.csv.write_csv(
            table.rename_columns(layout.headers), input_dir / layout.file_name
        )
    forecasts_df = run_forecast(
        spark, str(input_dir), str(tmp_path_factory.mktemp("run")), MANY_TREES
    )
    assert not forecasts_df.filter("forest_prediction IS NOT NULL").isEmpty()
    assert passes == [{0}, {1}]


def test_saved_model_scoring_uses_one_pass_per_level(spark, planted_dir, passes):
    scored_df = saved_model_scoring(spark, planted_dir, config=MANY_TREES)
    assert not scored_df.filter("model = 'forest' AND prediction IS NOT NULL").isEmpty()
    assert passes == [{0}, {1}]
