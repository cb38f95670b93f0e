"""Score a stream of forecast requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.columns import REQUEST_COLUMNS
from shelfcast.folders import Location
from shelfcast.models.linear import LinearModel, fit_linear
from shelfcast.operators.imputation import ImputationValues
from shelfcast.operators.splits import assign_holdout_month
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import run_concurrently
from shelfcast.sinks.item_parts import PairTable
from shelfcast.sinks.versions import Versions
from shelfcast.streaming.job import StreamJob, for_each_batch

FORECAST_SCHEMA = "request_id BIGINT, shop_id BIGINT, item_id BIGINT, has_history BOOLEAN, prediction DOUBLE"


class RequestScoring(StreamJob):
    """Appends one linear forecast per request to a table, with exactly-once semantics.

    The first run persists the model, each pair's latest features and the imputation values. All
    batches use only these artifacts, so predictions do not depend on request arrival time.
    """

    source_table = "forecast_requests"

    def __init__(self, folder: Location, prepared: PreparationPipeline) -> None:
        super().__init__(folder, prepared)
        self._kit = folder / "scoring-kit"
        self._forecasts = Versions(folder / "forecasts")

    def result(self) -> DataFrame:
        return self._forecasts.scan(FORECAST_SCHEMA)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        artifacts_dir = self._kit
        calendar = self.prepared.config.calendar
        artifacts_dir.publish(self._write_kit)
        model = LinearModel.load(artifacts_dir / "model")
        fill_values = ImputationValues.load(artifacts_dir / "fills")
        latest_features = PairTable(artifacts_dir / "latest")

        def score_batch(requests_df: DataFrame, batch_id: int) -> None:
            features_df = fill_values.apply(
                latest_features.rows_for(requests_df).attach(requests_df)
            )
            forecasts_df = model.predict(
                assign_holdout_month(features_df, calendar)
            ).selectExpr(
                *REQUEST_COLUMNS, "has_history IS NOT NULL AS has_history", "prediction"
            )
            self._forecasts.append(batch_id, forecasts_df)

        return for_each_batch(stream_df, score_batch)

    def _write_kit(self, artifacts_dir: Location) -> None:
        prepared = self.prepared
        features = self.prepared.config.linear.features
        run_concurrently(
            artifacts_dir.spark,
            lambda: fit_linear(prepared.train, features).save(artifacts_dir / "model"),
            lambda: PairTable.write(prepared.latest_features, artifacts_dir / "latest"),
            lambda: prepared.scoring_fills.save(artifacts_dir / "fills"),
        )
