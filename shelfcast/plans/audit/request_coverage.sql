-- uses: monthly_rollup
WITH history AS (
    SELECT shop_id, item_id, count(*) AS n_months, max(date_block_num) AS last_month
    FROM monthly_rollup WHERE date_block_num BETWEEN 0 AND 33 GROUP BY ALL
), requests AS (
    SELECT *, shop_id IN (SELECT shop_id FROM history) AS old_shop,
        item_id IN (SELECT item_id FROM history) AS old_item
    FROM forecast_requests
)
SELECT request_id, shop_id, item_id, CASE
        WHEN n_months > 0 THEN 'sold_here'
        WHEN NOT old_shop AND NOT old_item THEN 'new_both'
        WHEN NOT old_shop THEN 'new_shop'
        WHEN NOT old_item THEN 'new_item'
        ELSE 'not_sold_here'
    END AS coverage,
    coalesce(n_months, 0) AS months_with_sales, last_month
FROM requests LEFT JOIN history USING (shop_id, item_id)
