-- uses: sales_in_scope
SELECT date_block_num, shop_id, item_id, min(received_at) AS crossed_at,
    arg_min(so_far, received_at) AS units_at_crossing, max(total) AS final_units
FROM (
    SELECT *,
        nullif(sum(item_cnt_day) OVER (cell ORDER BY received_at), 'NaN'::DOUBLE) AS so_far,
        nullif(sum(item_cnt_day) OVER cell, 'NaN'::DOUBLE) AS total
    FROM sales_in_scope
    WHERE date_block_num IS NOT NULL AND item_category_id IS NOT NULL
    WINDOW cell AS (PARTITION BY date_block_num, shop_id, item_id))
WHERE so_far > 20
GROUP BY ALL
