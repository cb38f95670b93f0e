-- uses: sales_without_nan
SELECT row_number() OVER (
        ORDER BY sale_date NULLS LAST, date_block_num NULLS LAST, shop_id NULLS LAST,
            item_id NULLS LAST, item_price NULLS LAST, item_cnt_day NULLS LAST) AS row_no,
    sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day
FROM sales_without_nan
