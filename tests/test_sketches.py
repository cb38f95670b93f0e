"""Approximate results stay within their stated error bounds."""

import numpy as np
import pytest
from pytest import approx

from shelfcast.plans.audit.coverage import approx_panel_size
from shelfcast.plans.prepare.model_inputs import approx_median_imputation
from shelfcast.plans.reports.outliers import approx_monthly_quantiles
from shelfcast.statements import build_statement
from tests.tables import collect_sorted_rows, run_sql, run_statement


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_panel_size(spark, data_dir):
    exact_counts_sql = f"""SELECT count(*), count(DISTINCT shop_id), count(DISTINCT item_id),
            count(DISTINCT (shop_id, item_id)), count(DISTINCT (shop_id, item_id, date_block_num))
        FROM ({build_statement("scope_sales")})
        WHERE date_block_num IS NOT NULL AND item_category_id IS NOT NULL"""
    n_sales, *distinct_counts = (
        run_sql(data_dir, exact_counts_sql).to_pylist()[0].values()
    )
    (actual,) = approx_panel_size(spark, data_dir).collect()
    assert actual.n_sales == n_sales
    assert list(actual[1:5]) == approx(distinct_counts, rel=0.03)
    assert actual.est_panel_cells == 34 * actual.est_shops * actual.est_items


def test_monthly_quantiles(spark, data_dir):
    monthly = (
        run_statement(data_dir, "monthly_rollup")
        .to_pandas()
        .query("0 <= date_block_num <= 33")
    )
    actual = collect_sorted_rows(approx_monthly_quantiles(spark, data_dir))
    assert len(actual) == 10 * monthly.shop_id.nunique()
    for shop, measure, percentile, n_cells, estimate in actual:
        values = monthly[measure][monthly.shop_id == shop]
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        target_rank = values.count() * percentile / 100
        assert n_cells == len(values)
        assert min_rank <= max_rank
        assert (
            abs(np.clip(target_rank, min_rank, max_rank) - target_rank)
            <= 0.001 * n_cells + 1
        )


def test_median_imputation(spark, data_dir):
    unimputed = (
        run_statement(data_dir, "unfilled_rows").to_pandas().query("split == 'scoring'")
    )
    unimputed = unimputed.sort_values("request_id").reset_index()
    actual = approx_median_imputation(spark, data_dir).orderBy("request_id").toPandas()
    columns = ["item_mean", "shop_item_mean"]
    assert actual.had_gap.tolist() == unimputed[columns].isna().any(axis=1).tolist()
    for column in columns:
        for _, before in unimputed.groupby("shop_id")[column]:
            observed = before.dropna()
            after = actual[column][before.index]
            assert after[observed.index].tolist() == approx(observed.tolist())
            fill_values = after[before.isna()].unique()
            assert len(fill_values) <= 1
            for value in fill_values:
                assert (
                    np.isnan(value)
                    if observed.empty
                    else observed.min() <= value <= observed.max()
                )
                assert max(
                    (observed < value).sum(), (observed > value).sum()
                ) <= 0.51 * len(observed)
