-- uses: panel_features
SELECT CASE
    WHEN date_block_num = 33 THEN 'holdout'
    WHEN date_block_num >= 28 THEN 'validation'
    ELSE 'train'
END AS split, *
FROM panel_features
WHERE date_block_num = 33 OR (date_block_num >= 3 AND item_cnt_month IS NOT NULL)
