"""Linear regression of product sales on advertising spend."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.frames import aggregate, with_columns, create_literal_table
from shelfcast.functions.metrics import Errors
from shelfcast.functions.numeric import finite_or_null, all_not_null
from shelfcast.models.linear import fit_linear
from shelfcast.sinks.outputs import OutputStore
from shelfcast.sources.tables import read_table

CHANNELS = ("tv", "radio", "newspaper")
SALES_COLUMN = "product_sales"


def ad_sales_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each market's sales from its spend per channel, and write coefficients and errors.

    Training uses only markets with finite sales and finite spend in every channel. Markets with
    missing sales are still scored.
    """
    numeric_columns = [*CHANNELS, SALES_COLUMN]
    markets = read_table(spark, data_dir, "ad_spend")
    markets = with_columns(
        markets, **{name: finite_or_null(name) for name in numeric_columns}
    )
    markets = with_columns(markets, is_train=all_not_null(numeric_columns))
    model = fit_linear(
        markets.filter("is_train"), CHANNELS, SALES_COLUMN, scaled=False, centred=True
    )
    scored = model.predict(markets)

    outputs = OutputStore.open(spark, data_dir, output_dir)
    coefficients = create_literal_table(
        spark, model.raw_terms(), "term STRING, coefficient DOUBLE"
    )
    errors = aggregate(
        scored.filter("is_train"), [], **Errors(label=SALES_COLUMN).figures()
    )
    outputs.table("ad_coefficients", lambda: coefficients)
    outputs.table("ad_errors", lambda: errors)
    return scored.select("market_id", "is_train", "prediction")
