-- uses: monthly_rollup
SELECT date_block_num, shop_id, item_id,
    coalesce(item_category_id, 0) AS item_category_id,
    coalesce(item_price, 0) AS item_price,
    coalesce(mean_item_price, 0) AS mean_item_price,
    coalesce(item_cnt, 0) AS item_cnt,
    coalesce(mean_item_cnt, 0) AS mean_item_cnt,
    coalesce(transactions, 0) AS transactions,
    2013 + date_block_num // 12 AS year,
    date_block_num % 12 AS month
FROM (
    SELECT * FROM range(34) AS months(date_block_num),
        (SELECT DISTINCT shop_id FROM monthly_rollup),
        (SELECT DISTINCT item_id FROM monthly_rollup))
LEFT JOIN monthly_rollup USING (date_block_num, shop_id, item_id)
