-- uses: time_split
SELECT * EXCLUDE (known),
    avg(known) OVER (PARTITION BY shop_id) AS shop_mean,
    avg(known) OVER (PARTITION BY item_id) AS item_mean,
    avg(known) OVER (PARTITION BY shop_id, item_id) AS shop_item_mean,
    avg(known) OVER (PARTITION BY year) AS year_mean,
    avg(known) OVER (PARTITION BY month) AS month_mean
FROM (SELECT *, CASE WHEN split = 'train' THEN item_cnt_month END AS known FROM time_split)
WHERE split <> 'holdout'
