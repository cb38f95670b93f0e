-- uses: linear_forecast
SELECT segment_type, segment_id, count(*) AS n_rows, sum(label)::BIGINT AS actual_units,
    sum(prediction) AS predicted_units,
    sqrt(avg((prediction - label) ** 2)) AS rmse,
    avg(abs(prediction - label)) AS mae
FROM (
    SELECT label, prediction, unnest(['shop', 'category', 'month']) AS segment_type,
        unnest([shop_id, item_category_id, date_block_num]) AS segment_id
    FROM linear_forecast LEFT JOIN item_catalog USING (item_id)
    WHERE split = 'validation' AND prediction IS NOT NULL)
GROUP BY ALL
