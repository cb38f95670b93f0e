-- uses: dense_panel
SELECT month, sum(item_cnt) AS total_units FROM dense_panel GROUP BY month
