-- uses: linear_forecast, scoring_rows
SELECT shop_id, item_category_id, count(*) AS n_pairs,
    count(*) FILTER (NOT has_history) AS n_without_history, sum(prediction) AS forecast_units
FROM (
    SELECT DISTINCT ON (shop_id, item_id) shop_id, item_id, has_history, prediction
    FROM linear_forecast JOIN scoring_rows USING (request_id, shop_id, item_id))
LEFT JOIN item_catalog USING (item_id)
GROUP BY ALL
