-- uses: dense_panel, panel_features
SELECT date_block_num, shop_id, item_id, item_cnt, item_price, CASE
    WHEN item_cnt < 0 THEN 'negative_units'
    WHEN item_cnt > 20 THEN 'too_many_units'
    ELSE 'price_too_high'
END AS reason
FROM dense_panel ANTI JOIN panel_features USING (date_block_num, shop_id, item_id)
