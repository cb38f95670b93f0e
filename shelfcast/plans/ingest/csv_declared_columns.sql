-- The header names and types that each kind of file must have.
SELECT * FROM (VALUES
    ('sales', 'date', 'string'),
    ('sales', 'date_block_num', 'bigint'),
    ('sales', 'shop_id', 'bigint'),
    ('sales', 'item_id', 'bigint'),
    ('sales', 'item_price', 'double'),
    ('sales', 'item_cnt_day', 'double'),
    ('items', 'item_name', 'string'),
    ('items', 'item_id', 'bigint'),
    ('items', 'item_category_id', 'bigint'),
    ('shops', 'shop_name', 'string'),
    ('shops', 'shop_id', 'bigint'),
    ('categories', 'item_category_name', 'string'),
    ('categories', 'item_category_id', 'bigint'),
    ('requests', 'ID', 'bigint'),
    ('requests', 'shop_id', 'bigint'),
    ('requests', 'item_id', 'bigint'),
    ('submission', 'ID', 'bigint'),
    ('submission', 'item_cnt_month', 'double')
) AS declared(file_kind, column_name, declared_type)
