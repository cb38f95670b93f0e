-- uses: scope_sales, monthly_rollup, dense_panel, time_split, latest_records, scoring_rows
WITH staged AS (
    SELECT 'daily_sales' AS stage, shop_id, item_id, item_cnt_day AS units FROM sales_without_nan
    UNION ALL SELECT 'scope_sales', shop_id, item_id, item_cnt_day FROM scope_sales
    UNION ALL SELECT 'monthly_rollup', shop_id, item_id, item_cnt FROM monthly_rollup
    UNION ALL SELECT 'dense_panel', shop_id, item_id, item_cnt FROM dense_panel
    UNION ALL SELECT 'panel_features', shop_id, item_id, item_cnt FROM panel_features
    UNION ALL SELECT split, shop_id, item_id, item_cnt FROM time_split
    UNION ALL SELECT 'latest_records', shop_id, item_id, item_cnt FROM latest_records
    UNION ALL SELECT 'scoring_rows', shop_id, item_id, item_cnt FROM scoring_rows
)
SELECT names.stage, count(staged.stage) AS n_rows, count(DISTINCT shop_id) AS n_shops,
    count(DISTINCT item_id) AS n_items, coalesce(sum(units), 0) AS total_units
FROM unnest(['daily_sales', 'scope_sales', 'monthly_rollup', 'dense_panel', 'panel_features',
    'train', 'validation', 'holdout', 'latest_records', 'scoring_rows']) AS names(stage)
LEFT JOIN staged ON staged.stage = names.stage
GROUP BY ALL
