-- uses: dense_panel
SELECT *,
    lead(item_cnt) OVER pair AS item_cnt_month,
    CASE
        WHEN item_cnt <> 0 THEN floor(item_price / item_cnt)
        WHEN item_price = 0 THEN 0
        ELSE sign(item_price) * 'Infinity'::DOUBLE
    END AS item_price_unit,
    lag(item_cnt, 1, 0) OVER category AS item_cnt_shifted1,
    lag(item_cnt, 2, 0) OVER category AS item_cnt_shifted2,
    lag(item_cnt, 3, 0) OVER category AS item_cnt_shifted3,
    (item_cnt - item_cnt_shifted1 - item_cnt_shifted2 - item_cnt_shifted3) / 4 AS item_trend
FROM dense_panel
WHERE item_cnt BETWEEN 0 AND 20 AND item_price < 400000
WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num),
    category AS (PARTITION BY shop_id, item_id, item_category_id ORDER BY date_block_num)
