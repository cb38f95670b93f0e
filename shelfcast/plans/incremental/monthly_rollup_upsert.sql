-- uses: monthly_rollup
SELECT * FROM monthly_rollup JOIN (
    SELECT date_block_num, shop_id, item_id, min(load_no) AS first_load, max(load_no) AS last_load
    FROM (
        SELECT *,
            greatest(date_diff('month', TIMESTAMP '2015-08-01', received_at), 0)::INT AS load_no
        FROM daily_sales)
    GROUP BY ALL
) USING (date_block_num, shop_id, item_id)
