-- uses: prepare_model_inputs
WITH listed AS (
    SELECT split, request_id, date_block_num, shop_id, item_id, label,
        [item_cnt, item_cnt_shifted1, item_trend, mean_item_cnt, shop_mean] AS raw
    FROM prepare_model_inputs
), bounds AS (
    SELECT list(low ORDER BY place) AS lows, list(span ORDER BY place) AS spans
    FROM (
        SELECT place, min(value) AS low, coalesce(nullif(max(value) - min(value), 0), 1) AS span
        FROM (
            SELECT generate_subscripts(raw, 1) AS place, unnest(raw) AS value
            FROM listed WHERE split = 'train')
        GROUP BY place)
)
SELECT listed.* EXCLUDE (raw),
    (raw[1] - lows[1]) / spans[1] AS item_cnt,
    (raw[2] - lows[2]) / spans[2] AS item_cnt_shifted1,
    (raw[3] - lows[3]) / spans[3] AS item_trend,
    (raw[4] - lows[4]) / spans[4] AS mean_item_cnt,
    (raw[5] - lows[5]) / spans[5] AS shop_mean
FROM listed, bounds
