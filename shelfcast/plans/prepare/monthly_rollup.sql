-- uses: sales_in_scope
SELECT date_block_num, shop_id, item_category_id, item_id,
    nullif(round(coalesce(sum(s.item_price), 0), 2), 'NaN'::DOUBLE) AS item_price,
    nullif(avg(s.item_price), 'NaN'::DOUBLE) AS mean_item_price,
    nullif(coalesce(sum(item_cnt_day), 0), 'NaN'::DOUBLE) AS item_cnt,
    nullif(avg(item_cnt_day), 'NaN'::DOUBLE) AS mean_item_cnt,
    count(item_cnt_day) AS transactions
FROM sales_in_scope s
WHERE date_block_num IS NOT NULL AND item_category_id IS NOT NULL
GROUP BY ALL
