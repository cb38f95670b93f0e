-- uses: linear_forecast, sales_without_nan
WITH pairs AS (
    SELECT shop_id, item_id, prediction, coalesce(sold, 0) AS actual
    FROM (SELECT DISTINCT ON (shop_id, item_id) * FROM linear_forecast WHERE split = 'scoring')
    LEFT JOIN (
        SELECT shop_id, item_id, sum(item_cnt_day) AS sold
        FROM sales_without_nan WHERE date_block_num = 33 GROUP BY ALL
    ) USING (shop_id, item_id)
)
SELECT shop_id, count(*) AS n_pairs, sum(prediction) AS forecast_units, sum(actual) AS actual_units,
    sqrt(avg((prediction - actual) ** 2)) AS rmse, avg(abs(prediction - actual)) AS mae
FROM pairs
GROUP BY shop_id
