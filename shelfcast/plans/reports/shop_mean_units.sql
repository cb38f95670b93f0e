-- uses: dense_panel
SELECT shop_id, count(*) AS n_cells, avg(item_cnt) AS mean_units FROM dense_panel GROUP BY shop_id
