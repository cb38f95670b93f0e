"""Each boosting round stores and trains on only the data its tree needs."""

from pytest import approx

from shelfcast import BoostedSettings
from shelfcast.frames import with_columns
from shelfcast.models import boosted, trees
from shelfcast.models.examples import WeightedExamples


def test_tree_trains_on_one_row_per_distinct_feature_combination(spark, monkeypatch):
    feature_exprs = {f"digit{place}": f"id DIV {4**place} % 4" for place in range(5)}
    label_expr = f"({' + '.join(feature_exprs.values())}) * 100 + pmod(hash(id), 300)"
    train_df = with_columns(
        spark.range(4**6), split="'train'", label=label_expr, **feature_exprs
    )
    tree_data = trees.TreeData(WeightedExamples.of(train_df, list(feature_exprs)))
    settings = BoostedSettings(max_rounds=2, max_depth=4, min_leaf_rows=200)
    unmerged_model = boosted.fit_boosted(tree_data, settings)
    fit_row_counts = []

    def fit_tree_spy(df, *args):
        fit_row_counts.append(df.count())
        return trees.fit_tree(df, *args)

    monkeypatch.setattr(boosted, "fit_tree", fit_tree_spy)
    monkeypatch.setattr(boosted, "MIN_ROWS_TO_MERGE", 1, raising=False)
    merged_model = boosted.fit_boosted(tree_data, settings)
    assert fit_row_counts == [4**3] * 2
    assert merged_model.train_rmse == approx(unmerged_model.train_rmse)
    assert merged_model.importances == approx(unmerged_model.importances)


def test_small_bundles_sample_rows_independently_without_storing_counts(spark):
    train_df = spark.range(1, 41).selectExpr(
        "'train' AS split", "id AS x", "0L label", "id AS copies"
    )
    sampled_df = trees.TreeData(WeightedExamples(["x"], train_df)).drawn([3, 4], 0.25)
    assert sampled_df.filter("draws IS NULL").count() == 12
    is_sampled_sql = f"xxhash64(bundle_id, copy, 4) & {2**32 - 1} < {2**30}"
    expected_count_sql = f"size(filter(sequence(1, copies), copy -> {is_sampled_sql}))"
    counts = sampled_df.selectExpr(
        trees.sample_count_sql([3, 4], 1, 0.25), expected_count_sql
    ).collect()
    assert len(counts) == 40 and all(actual == expected for actual, expected in counts)
