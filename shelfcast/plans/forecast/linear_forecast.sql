-- uses: minmax_scaled_features, linear_weights
SELECT split, request_id, date_block_num, shop_id, item_id, label,
    w[1] + w[2] * item_cnt + w[3] * item_cnt_shifted1 + w[4] * item_trend + w[5] * mean_item_cnt
        + w[6] * shop_mean AS prediction
FROM minmax_scaled_features, linear_weights
