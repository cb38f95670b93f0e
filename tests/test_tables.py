"""Declared schemas are enforced when reading input tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelfcast.errors import InputError
from shelfcast.plans.audit.inputs import late_sales_restatement
from shelfcast.sources.tables import read_table
from tests.awkward import make_sale
from tests.tables import make_arrow_table


def test_columns_are_reordered_and_cast_to_declared_schema(spark, tmp_path):
    shops = pa.table(
        {"note": ["x"], "shop_name": ["Mall"], "shop_id": pa.array([4], pa.int32())}
    )
    pq.write_table(shops, tmp_path / "shops.parquet")
    df = read_table(spark, str(tmp_path), "shops")
    assert df.dtypes == [("shop_id", "bigint"), ("shop_name", "string")]


def test_missing_table_or_column_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="missing input table"):
        read_table(spark, str(tmp_path), "shops")
    pq.write_table(pa.table({"shop_id": [4]}), tmp_path / "shops.parquet")
    with pytest.raises(InputError, match="lacks the column.s. shop_name"):
        read_table(spark, str(tmp_path), "shops")


def test_missing_received_at_fails_only_jobs_that_require_it(spark, tmp_path):
    sales = make_arrow_table(
        "daily_sales", [make_sale(0, 1, 2, 3.0, 4.0)]
    ).drop_columns("received_at")
    pq.write_table(sales, tmp_path / "daily_sales.parquet")
    assert read_table(spark, str(tmp_path), "daily_sales").count() == 1
    with pytest.raises(AnalysisException, match="received_at"):
        late_sales_restatement(spark, str(tmp_path))
