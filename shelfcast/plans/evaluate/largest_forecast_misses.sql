-- uses: linear_forecast
SELECT shop_id,
    row_number() OVER (
        PARTITION BY shop_id ORDER BY abs(prediction - label) DESC, item_id, date_block_num
    )::INT AS miss_rank,
    item_id, item_name, date_block_num, label, prediction, abs(prediction - label) AS abs_error
FROM linear_forecast LEFT JOIN item_catalog USING (item_id)
WHERE split = 'validation' AND prediction IS NOT NULL
QUALIFY miss_rank <= 10
