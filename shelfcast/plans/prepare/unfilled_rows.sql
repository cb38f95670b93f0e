-- The rows of all three sets before any gap is filled.
-- uses: encoded_rows, latest_records
SELECT * EXCLUDE (item_category_id, item_cnt_month) REPLACE (transactions::DOUBLE AS transactions)
FROM (
    SELECT *, trunc(item_cnt_month)::BIGINT AS label FROM encoded_rows
    UNION ALL BY NAME
    SELECT 'scoring' AS split, r.*, 33::BIGINT AS date_block_num,
        2015::BIGINT AS year, 9::BIGINT AS month, l.shop_id IS NOT NULL AS has_history,
        l.* EXCLUDE (date_block_num, shop_id, item_id, year, month)
    FROM forecast_requests r
    LEFT JOIN latest_records l ON l.shop_id = r.shop_id AND l.item_id = r.item_id)
