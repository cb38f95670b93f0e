-- uses: dense_panel
SELECT max_cnt::BIGINT AS max_cnt, max_price::BIGINT AS max_price,
    count(*) FILTER (is_kept) AS n_kept,
    count(*) FILTER (NOT is_kept) AS n_dropped,
    coalesce(sum(item_cnt) FILTER (is_kept), 0) AS units_kept,
    coalesce(sum(item_cnt) FILTER (NOT is_kept), 0) AS units_dropped
FROM (
    SELECT *, item_cnt BETWEEN 0 AND max_cnt AND item_price < max_price AS is_kept
    FROM (
        SELECT * FROM unnest([5, 10, 20, 40, 100]) AS units(max_cnt),
            unnest([100000, 400000, 1600000]) AS prices(max_price))
    LEFT JOIN dense_panel ON true)
GROUP BY ALL
