"""Regression tests for the physical plan properties that job performance depends on."""

import re

import pytest

from shelfcast.columns import TIME_SPLITS
from shelfcast.frames import with_columns
from shelfcast.jobs import BATCH_JOBS
from shelfcast.operators import lookup
from shelfcast.operators.lookup import BROADCAST_SETTING
from shelfcast.operators.panel import TASK_SETTING, explode_series
from shelfcast.plans.evaluate.errors import find_largest_errors
from shelfcast.preparation import PreparationPipeline
from tests.tables import collect_sorted_rows

# The JVM does not JIT-compile larger methods; they run interpreted, about 30x slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return PreparationPipeline.read(spark, sample_dir).labelled


def test_dense_panel_has_no_shuffle_or_sort(labelled, plan_of):
    assert not re.search(
        r"\b(Exchange|Sort|Window)\b|Cartesian|NestedLoop", plan_of(labelled)
    )


def test_dense_panel_codegen_stays_below_jit_method_limit(labelled, plan_of, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(labelled.select("*"), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("name", ["validate_inputs", "input_summary"])
def test_audits_use_materialized_counts_without_rescanning_sales(
    spark, sample_dir, plan_of, name
):
    assert "daily_sales" not in plan_of(BATCH_JOBS[name](spark, sample_dir))


def test_rollup_scans_sales_once_with_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(BATCH_JOBS["monthly_rollup"](spark, sample_dir))
    (scan,) = (line for line in plan.splitlines() if "daily_sales" in line)
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(date_block_num\)", scan)
    assert "sale_date" not in scan and "received_at" not in scan


def test_large_item_catalog_is_joined_after_aggregation(
    spark, sample_dir, plan_of, set_conf
):
    set_conf(BROADCAST_SETTING, -1)
    plan = plan_of(BATCH_JOBS["monthly_rollup"](spark, sample_dir))
    assert plan.index("SortMergeJoin [item_id") < plan.index("partial_sum(item_price")


def test_largest_errors_are_limited_before_shuffle(labelled, plan_of):
    plan = plan_of(
        find_largest_errors(with_columns(labelled, prediction="item_cnt"), per_shop=10)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_largest_errors_name_lookup_does_not_shuffle_catalog(
    spark, sample_dir, plan_of, monkeypatch
):
    captured_dfs = []
    original_materialize = lookup.materialize
    monkeypatch.setattr(
        lookup,
        "materialize",
        lambda df, name: captured_dfs.append(df) or original_materialize(df, name),
    )
    captured_dfs.append(BATCH_JOBS["largest_forecast_misses"](spark, sample_dir))
    (plan,) = (plan for plan in map(plan_of, captured_dfs) if "item_catalog" in plan)
    assert not re.search(r"\b(Exchange|Sort)\b", plan)


def test_each_split_explodes_only_its_own_months(spark, sample_dir, plan_of):
    pipeline = PreparationPipeline.read(spark, sample_dir, features=["item_cnt"])
    calendar = pipeline.config.calendar
    for split in TIME_SPLITS:
        months = calendar.months_of(split)
        months_df = (
            explode_series(pipeline.series, calendar, months)
            .select("date_block_num")
            .distinct()
        )
        assert collect_sorted_rows(months_df) == [(month,) for month in months]
    plan = plan_of(pipeline.separate_sets.filter("split = 'validation'"))
    assert plan.count("Generate") == plan.count("Generate posexplode(slice(") == 1


def test_reconciliation_does_not_explode_series(spark, sample_dir, plan_of):
    plan = plan_of(BATCH_JOBS["stage_reconciliation"](spark, sample_dir))
    assert "posexplode" not in plan and "daily_sales.parquet" not in plan


def test_partitions_are_sized_by_exploded_row_count(spark, sample_dir, set_conf):
    set_conf(TASK_SETTING, 1000)
    pipeline = PreparationPipeline.read(spark, sample_dir, features=["item_cnt"])
    for df in (pipeline.train, BATCH_JOBS["dense_panel"](spark, sample_dir)):
        partition_sizes_df = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(collect_sorted_rows(partition_sizes_df, "count")) < (2000,)


@pytest.mark.parametrize(
    "name", ["enrich_sales", "validate_inputs", "request_coverage"]
)
def test_spark_size_estimate_alone_does_not_trigger_broadcast(
    spark, sample_dir, plan_of, set_conf, name
):
    set_conf(BROADCAST_SETTING, -1)
    assert "Broadcast" not in plan_of(BATCH_JOBS[name](spark, sample_dir))
