-- A comparison with NaN would not do: Parquet statistics omit NaN, so DuckDB may fold it away.
SELECT * REPLACE (
    CASE WHEN NOT isnan(item_price) THEN item_price END AS item_price,
    CASE WHEN NOT isnan(item_cnt_day) THEN item_cnt_day END AS item_cnt_day)
FROM daily_sales
