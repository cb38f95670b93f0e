-- uses: encoded_rows
SELECT * EXCLUDE (split)
FROM encoded_rows
QUALIFY date_block_num = max(date_block_num) OVER (PARTITION BY shop_id, item_id)
