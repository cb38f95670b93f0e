-- uses: monthly_rollup
SELECT 'shop_id' AS key_name, shop_id AS key_value, count(*) AS n_cells,
    min(date_block_num) AS first_month, max(date_block_num) AS last_month
FROM monthly_rollup GROUP BY shop_id
UNION ALL
SELECT 'item_id', item_id, count(*), min(date_block_num), max(date_block_num)
FROM monthly_rollup GROUP BY item_id
