-- uses: csv_accepted_records
SELECT file_id, file_kind,
    CASE file_kind
        WHEN 'items' THEN field['item_id']
        WHEN 'shops' THEN field['shop_id']
        ELSE field['item_category_id']
    END::BIGINT AS entity_id,
    coalesce(field['item_name'], field['shop_name'], field['item_category_name']) AS entity_name,
    CASE WHEN file_kind = 'items' THEN field['item_category_id'] END::BIGINT AS parent_category_id
FROM csv_accepted_records
WHERE file_kind IN ('items', 'shops', 'categories')
