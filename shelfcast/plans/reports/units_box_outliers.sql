-- uses: dense_panel, units_box_stats
SELECT item_cnt, CASE WHEN item_cnt < whisker_low THEN 'below' ELSE 'above' END AS side,
    count(*) AS n_cells
FROM dense_panel JOIN units_box_stats ON item_cnt NOT BETWEEN whisker_low AND whisker_high
GROUP BY ALL
