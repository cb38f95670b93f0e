"""Train, save, load and evaluate the boosted, forest and linear models by name."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import ForecastConfig
from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.frames import union_all
from shelfcast.models.base import Model
from shelfcast.models.boosted import BoostedModel, fit_boosted
from shelfcast.models.examples import WEIGHT_COLUMN, WeightedExamples
from shelfcast.models.forest import ForestModel, fit_forest
from shelfcast.models.linear import LinearModel, fit_linear
from shelfcast.models.trees import TreeData
from shelfcast.session import map_concurrently
from shelfcast.sinks.outputs import OutputStore
from shelfcast.stages import stage

MODEL_TYPES = {"boosted": BoostedModel, "forest": ForestModel, "linear": LinearModel}
MODEL_NAMES = tuple(MODEL_TYPES)

MODELS_FOLDER = "models"


def required_features(
    config: ForecastConfig, names: Sequence[str] = MODEL_NAMES
) -> set[str]:
    """Return the union of the features used by the named models."""
    return {feature for name in names for feature in getattr(config, name).features}


def fit_model(name: str, examples: WeightedExamples, config: ForecastConfig) -> Model:
    """Fit a model on the train split. Validation rows are only used for early stopping in boosting."""
    match name:
        case "boosted":
            return fit_boosted(TreeData(examples), config.boosted)
        case "forest":
            return fit_forest(TreeData(examples), config.forest)
        case "linear":
            return fit_linear(examples.train, examples.features, weight=WEIGHT_COLUMN)
    raise ValueError(f"unknown model {name!r}")


class TrainingRun:
    """Trains and evaluates one model on the train and validation rows returned by ``labelled``.

    If ``outputs`` is given, the model is loaded from it when present, and saved to it otherwise.
    """

    def __init__(
        self,
        name: str,
        labelled: Callable[[], DataFrame],
        config: ForecastConfig,
        outputs: OutputStore | None = None,
    ) -> None:
        self.name = name
        self._labelled = labelled
        self._config = config
        self._outputs = outputs

    @stage
    def examples(self) -> WeightedExamples:
        """Build weighted examples from the labelled rows, using only this model's features."""
        return WeightedExamples.of(
            self._labelled(), getattr(self._config, self.name).features
        )

    @stage
    def model(self) -> Model:
        """Load or fit the model. Loading does not compute the examples."""
        output_name = f"{MODELS_FOLDER}/{self.name}"
        if self._outputs and self._outputs.has(output_name):
            return MODEL_TYPES[self.name].load(self._outputs.folder / output_name)
        model = fit_model(self.name, self.examples, self._config)
        if self._outputs:
            self._outputs.publish(output_name, model.save)
        return model

    def errors(self) -> DataFrame:
        """Return the model's error metrics as a single row."""
        return self.examples.errors(self.name, self.model)


class TrainingSuite:
    """Trains several models concurrently, since boosting alone leaves most of a cluster idle."""

    def __init__(
        self,
        spark: SparkSession,
        labelled: Callable[[], DataFrame],
        config: ForecastConfig,
        outputs: OutputStore | None = None,
        names: Sequence[str] = MODEL_NAMES,
    ) -> None:
        self._spark = spark
        self._trainings = {
            name: TrainingRun(name, labelled, config, outputs) for name in names
        }

    def models(self) -> dict[str, Model]:
        """Return the fitted models, keyed by name."""
        return map_concurrently(
            self._spark, self._trainings, lambda name: self._trainings[name].model
        )

    def errors(self) -> DataFrame:
        """Return one row of error metrics per model."""
        metrics = map_concurrently(
            self._spark, self._trainings.values(), TrainingRun.errors
        )
        return union_all(metrics.values())


def load_models(run_folder: Location) -> dict[str, Model]:
    """Load all three models saved by a run."""
    folder = run_folder / MODELS_FOLDER
    if missing := [name for name in MODEL_NAMES if not (folder / name).exists()]:
        raise InputError(f"{folder} lacks the saved model(s) {', '.join(missing)}")
    return map_concurrently(
        folder.spark, MODEL_NAMES, lambda name: MODEL_TYPES[name].load(folder / name)
    )


def predict_all(
    models: Mapping[str, Model], df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score all models in one pass, returning ``keys`` and a ``<name>_prediction`` column each."""
    for name, model in models.items():
        df = model.predict(df, f"{name}_prediction")
    return df.select(*keys, *(f"{name}_prediction" for name in models))


def predict_each(
    models: Mapping[str, Model], df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``predict_all``, but unpivoted into ``model`` and ``prediction`` columns."""
    stack_args = ", ".join(f"'{name}', {name}_prediction" for name in models)
    stack_expr = f"stack({len(models)}, {stack_args}) AS (model, prediction)"
    return predict_all(models, df, keys).selectExpr(*keys, stack_expr)
