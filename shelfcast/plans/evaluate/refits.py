"""Evaluation jobs that refit the linear model per test month or per shop."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import TARGET_MEANS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.metrics import Errors
from shelfcast.functions.numeric import case_by_key
from shelfcast.models.examples import WEIGHT_COLUMN, WEIGHTED_ERRORS, WeightedExamples
from shelfcast.models.linear import GroupedLinearModels, fit_linear, fit_linear_folds
from shelfcast.operators.lookup import Lookup, shuffle_join
from shelfcast.operators.splits import add_integer_label
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import run_concurrently


def rolling_backtest(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Refit the linear model before each validation month to measure error stability.

    Each fold trains on all earlier months and recomputes ``shop_mean`` over that expanding window.
    Duplicate rows are collapsed into weighted examples, and all folds are fitted in a single pass.
    """
    calendar = config.calendar
    base_features = _features_without_shop_mean(config)
    if leaky_features := [name for name in base_features if name in TARGET_MEANS]:
        raise ValueError(f"the backtest cannot refit {', '.join(leaky_features)}")
    labelled = add_integer_label(
        PreparationPipeline.read(spark, data_dir, config, base_features).encoded
    )

    last_test_month = calendar.holdout_month - 1
    first_fold_expr = f"greatest(date_block_num + 1, {calendar.validation_start})"
    eligible = with_columns(labelled, first_use=first_fold_expr).filter(
        f"first_use <= {last_test_month}"
    )
    weighted = WeightedExamples.of(
        eligible, ["first_use", "shop_id", *base_features, "item_cnt_month"]
    ).rows
    folds = with_columns(
        weighted, test_month=f"explode(sequence(first_use, {last_test_month}))"
    )

    group_keys = ["test_month", "shop_id"]
    means = aggregate(
        folds,
        group_keys,
        shop_mean=f"sum({WEIGHT_COLUMN} * item_cnt_month) / sum({WEIGHT_COLUMN})",
    )
    shop_means = Lookup.short(means, *group_keys)
    train = shop_means.attach(folds)
    test = with_columns(
        labelled.filter("split = 'validation'"), test_month="date_block_num"
    )
    models = fit_linear_folds(
        train, "test_month", config.linear.features, weight=WEIGHT_COLUMN
    )
    prediction_expr = case_by_key(
        "test_month", {month: model.formula for month, model in models.items()}
    )

    train_errors = aggregate(
        with_columns(train, prediction=prediction_expr),
        ["test_month"],
        n_train=WEIGHTED_ERRORS.n_rows,
        train_rmse=WEIGHTED_ERRORS.rmse,
    )
    test_errors = aggregate(
        with_columns(shop_means.attach(test, "inner"), prediction=prediction_expr),
        ["test_month"],
        n_test="count(*)",
        test_rmse=Errors().rmse,
        test_mae=Errors().mae,
        test_r2=Errors().r2,
    )
    return shuffle_join(train_errors, test_errors, ["test_month"], "inner").select(
        "test_month",
        "n_train",
        "n_test",
        "train_rmse",
        "test_rmse",
        "test_mae",
        "test_r2",
    )


def per_shop_linear_models(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit one linear model per shop and compare its errors with the global, chain-wide model's."""
    features = config.linear.features
    base_features = _features_without_shop_mean(config)
    labelled = PreparationPipeline.read(spark, data_dir, config, features).labelled
    examples = WeightedExamples.of(
        labelled, list(dict.fromkeys(["shop_id", *features]))
    )
    global_model, shop_models = run_concurrently(
        spark,
        lambda: fit_linear(examples.train, features, weight=WEIGHT_COLUMN),
        lambda: GroupedLinearModels.fit(
            examples.train, "shop_id", base_features, WEIGHT_COLUMN
        ),
    )
    train_errors, validation_errors = map(
        WEIGHTED_ERRORS.in_split, ("train", "validation")
    )
    return aggregate(
        shop_models.predict(global_model.predict(examples.rows, "chain_prediction")),
        ["shop_id"],
        n_train=train_errors.n_rows,
        n_validation=validation_errors.n_rows,
        train_rmse=train_errors.rmse,
        validation_rmse=validation_errors.rmse,
        chain_validation_rmse=Errors("chain_prediction", weight=WEIGHT_COLUMN)
        .in_split("validation")
        .rmse,
    ).filter("n_train > 0")


def _features_without_shop_mean(config: ForecastConfig) -> list[str]:
    return [name for name in config.linear.features if name != "shop_mean"]
