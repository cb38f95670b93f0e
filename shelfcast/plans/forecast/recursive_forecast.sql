-- The list holds the units of the newest month and of the three before it.
-- uses: scoring_rows, linear_raw_weights
WITH RECURSIVE rolled(request_id, shop_id, item_id, mean_item_cnt, shop_mean, horizon, units) AS (
    SELECT request_id, shop_id, item_id, mean_item_cnt, shop_mean, 1, [
        intercept + slopes['item_cnt'] * item_cnt + slopes['item_cnt_shifted1'] * item_cnt_shifted1
            + slopes['item_trend'] * item_trend
            + slopes['mean_item_cnt'] * mean_item_cnt + slopes['shop_mean'] * shop_mean,
        item_cnt, item_cnt_shifted1, item_cnt_shifted2]
    FROM scoring_rows, linear_raw_weights
    UNION ALL
    SELECT request_id, shop_id, item_id, mean_item_cnt, shop_mean, horizon + 1, [
        intercept + slopes['item_cnt'] * units[1] + slopes['item_cnt_shifted1'] * units[2]
            + slopes['item_trend'] * (units[1] - units[2] - units[3] - units[4]) / 4
            + slopes['mean_item_cnt'] * mean_item_cnt + slopes['shop_mean'] * shop_mean,
        units[1], units[2], units[3]]
    FROM rolled, linear_raw_weights
    WHERE horizon < 6
)
SELECT request_id, shop_id, item_id, horizon, units[1] AS prediction FROM rolled
