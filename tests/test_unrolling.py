"""Exploding a month range of a series does not copy the full series into each output row."""

import re

from shelfcast.config import Calendar
from shelfcast.operators.panel import CELL_VALUES, explode_series
from shelfcast.sinks.scratch import materialize
from tests.tables import collect_sorted_rows


def test_exploding_month_range_uses_whole_stage_codegen(spark, capsys):
    cell_fields = ", ".join(
        ["5L AS date_block_num", *(f"2D AS {name}" for name in CELL_VALUES)]
    )
    series_df = spark.range(1).selectExpr(
        f"array(struct({cell_fields})) AS cells", "array(1L, 4L) dropped"
    )
    exploded_df = explode_series(
        materialize(series_df, "series"), Calendar(), range(3, 7)
    )
    assert collect_sorted_rows(exploded_df, "date_block_num", "item_cnt") == [
        (3, 0),
        (5, 2),
        (6, 0),
    ]
    exploded_df.explain()
    assert re.search(r"\*\(\d+\) Generate posexplode", capsys.readouterr().out)
