-- uses: csv_accepted_records
WITH winners AS (
    SELECT field['item_id']::BIGINT AS item_id,
        field['item_name'] AS item_name,
        field['item_category_id']::BIGINT AS item_category_id
    FROM csv_accepted_records
    WHERE file_kind = 'items' AND item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY fetched_at DESC, file_id DESC, record_no DESC) = 1
)
SELECT w.*, CASE
    WHEN c.item_id IS NULL THEN 'inserted'
    WHEN w.item_name IS DISTINCT FROM c.item_name
        OR w.item_category_id IS DISTINCT FROM c.item_category_id THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM winners w LEFT JOIN item_catalog c ON c.item_id = w.item_id
UNION ALL
SELECT item_id, item_name, item_category_id, 'unchanged'
FROM item_catalog ANTI JOIN winners USING (item_id)
