-- uses: linear_weights, prepare_model_inputs
SELECT unnest(['intercept', 'item_cnt', 'item_cnt_shifted1', 'item_trend', 'mean_item_cnt',
        'shop_mean']) AS term,
    unnest(w) AS coefficient, unnest(lows) AS train_min, unnest(highs) AS train_max
FROM linear_weights, (
    SELECT [NULL, min(item_cnt), min(item_cnt_shifted1), min(item_trend), min(mean_item_cnt),
            min(shop_mean)] AS lows,
        [NULL, max(item_cnt), max(item_cnt_shifted1), max(item_trend), max(mean_item_cnt),
            max(shop_mean)] AS highs
    FROM prepare_model_inputs WHERE split = 'train')
WHERE w IS NOT NULL
