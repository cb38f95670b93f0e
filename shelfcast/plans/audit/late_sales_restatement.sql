-- uses: sales_without_nan
SELECT date_block_num, shop_id, count(*) AS n_rows, count(*) FILTER (is_late) AS n_late,
    coalesce(sum(item_cnt_day) FILTER (NOT is_late), 0) AS units_at_close,
    coalesce(sum(item_cnt_day), 0) AS units_final
FROM (
    SELECT *, received_at >= TIMESTAMP '2013-02-02' + to_months(date_block_num::INT) AS is_late
    FROM sales_without_nan
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL)
GROUP BY ALL
