SELECT 'submission_template' AS table_name, row_number() OVER (ORDER BY request_id)::INT AS row_no,
    request_id AS row_id, item_cnt_month, NULL::VARCHAR AS item_category_name
FROM submission_template
QUALIFY row_no <= 5
UNION ALL
SELECT 'item_categories', row_number() OVER (ORDER BY item_category_id)::INT AS row_no,
    item_category_id, NULL, item_category_name
FROM item_categories
QUALIFY row_no <= 5
