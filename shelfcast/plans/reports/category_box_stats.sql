-- uses: monthly_rollup
SELECT item_category_id, count(*) AS n_cells, max(q[1]) AS q1, max(q[2]) AS q2, max(q[3]) AS q3,
    min(item_cnt) FILTER (item_cnt >= low) AS whisker_low,
    max(item_cnt) FILTER (item_cnt <= high) AS whisker_high,
    count(*) FILTER (item_cnt < low) AS n_below,
    count(*) FILTER (item_cnt > high) AS n_above,
    min(item_cnt) AS min_units, max(item_cnt) AS max_units
FROM (
    SELECT item_category_id, item_cnt,
        quantile_cont(item_cnt, [0.25, 0.5, 0.75]) OVER (PARTITION BY item_category_id) AS q,
        q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM monthly_rollup
    WHERE date_block_num BETWEEN 0 AND 33 AND item_cnt IS NOT NULL)
GROUP BY item_category_id
