-- uses: sales_in_scope
SELECT sale_date, date_block_num, shop_id, item_category_id, item_id, item_price, item_cnt_day
FROM sales_in_scope
