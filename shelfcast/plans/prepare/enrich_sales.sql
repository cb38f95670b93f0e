-- uses: sales_without_nan
SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
    item_name, item_category_id, shop_name, item_category_name
FROM sales_without_nan
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN shops USING (shop_id)
LEFT JOIN item_categories USING (item_category_id)
