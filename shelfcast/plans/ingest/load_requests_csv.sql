-- uses: csv_accepted_records
SELECT request_id, shop_id, item_id, count(*) AS n_records
FROM (
    SELECT field['ID']::BIGINT AS request_id,
        field['shop_id']::BIGINT AS shop_id,
        field['item_id']::BIGINT AS item_id
    FROM csv_accepted_records WHERE file_kind = 'requests')
WHERE request_id IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY request_id, shop_id, item_id
QUALIFY count(*) OVER (PARTITION BY request_id) = 1
