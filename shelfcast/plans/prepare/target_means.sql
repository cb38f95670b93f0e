-- uses: time_split
SELECT CASE
        WHEN shop_id IS NOT NULL AND item_id IS NOT NULL THEN 'shop_item_mean'
        WHEN shop_id IS NOT NULL THEN 'shop_mean'
        WHEN item_id IS NOT NULL THEN 'item_mean'
        WHEN year IS NOT NULL THEN 'year_mean'
        ELSE 'month_mean'
    END AS mean_name,
    shop_id, item_id, year, month, count(*) AS n_rows, avg(item_cnt_month) AS target_mean
FROM time_split
WHERE split = 'train'
GROUP BY GROUPING SETS ((shop_id), (item_id), (shop_id, item_id), (year), (month))
