-- uses: panel_features
SELECT *,
    lag(item_cnt, 1, 0) OVER pair AS item_cnt_shifted1,
    lag(item_cnt, 2, 0) OVER pair AS item_cnt_shifted2,
    lag(item_cnt, 3, 0) OVER pair AS item_cnt_shifted3,
    (item_cnt - item_cnt_shifted1 - item_cnt_shifted2 - item_cnt_shifted3) / 4 AS item_trend
FROM (SELECT date_block_num, shop_id, item_id, item_cnt FROM panel_features)
WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)
