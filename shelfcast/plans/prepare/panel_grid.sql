-- uses: monthly_rollup, dense_panel, panel_features
SELECT shop_id, item_id,
    count(m.transactions) FILTER (f.year IS NOT NULL) AS n_sold,
    count(f.year) - n_sold AS n_empty,
    count(*) - count(f.year) AS n_outliers
FROM dense_panel
LEFT JOIN monthly_rollup m USING (date_block_num, shop_id, item_id)
LEFT JOIN panel_features f USING (date_block_num, shop_id, item_id)
GROUP BY shop_id, item_id
