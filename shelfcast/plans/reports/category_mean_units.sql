-- uses: dense_panel
SELECT item_category_id, count(*) AS n_cells, avg(item_cnt) AS mean_units
FROM dense_panel
GROUP BY item_category_id
