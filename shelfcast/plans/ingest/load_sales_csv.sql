-- uses: csv_accepted_records
SELECT file_id,
    field['date'] AS sale_date,
    field['date_block_num']::BIGINT AS date_block_num,
    field['shop_id']::BIGINT AS shop_id,
    field['item_id']::BIGINT AS item_id,
    field['item_price']::DOUBLE AS item_price,
    field['item_cnt_day']::DOUBLE AS item_cnt_day
FROM csv_accepted_records
WHERE file_kind = 'sales'
