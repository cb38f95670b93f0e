-- uses: filled_rows
SELECT split, request_id, date_block_num, shop_id, item_id, item_price, mean_item_price, item_cnt,
    mean_item_cnt, transactions, year, month, item_price_unit, item_cnt_shifted1,
    item_cnt_shifted2, item_cnt_shifted3, item_trend, shop_mean, item_mean, shop_item_mean,
    year_mean, month_mean, label
FROM filled_rows
