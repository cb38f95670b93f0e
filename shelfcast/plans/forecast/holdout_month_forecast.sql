-- uses: linear_forecast, linear_raw_weights, panel_features, target_means
WITH newest AS (
    SELECT f.shop_id, f.item_id,
        intercept + slopes['item_cnt'] * item_cnt + slopes['item_cnt_shifted1'] * item_cnt_shifted1
            + slopes['item_trend'] * item_trend
            + slopes['mean_item_cnt'] * mean_item_cnt + slopes['shop_mean'] * target_mean AS fresh
    FROM panel_features f
    JOIN target_means m ON m.shop_id = f.shop_id AND mean_name = 'shop_mean', linear_raw_weights
    WHERE date_block_num = 33
)
SELECT request_id, l.shop_id, l.item_id, n.shop_id IS NOT NULL AS from_holdout,
    CASE WHEN from_holdout THEN fresh ELSE l.prediction END AS prediction
FROM linear_forecast l LEFT JOIN newest n ON n.shop_id = l.shop_id AND n.item_id = l.item_id
WHERE split = 'scoring'
