-- uses: sales_without_nan
WITH counts AS (
    SELECT 'daily_sales' AS table_name, count(*) AS n_rows,
        ['sale_date', 'date_block_num', 'shop_id', 'item_id', 'item_price', 'item_cnt_day',
            'received_at'] AS names,
        ['string', 'bigint', 'bigint', 'bigint', 'double', 'double', 'timestamp'] AS kinds,
        [count(sale_date), count(date_block_num), count(shop_id), count(item_id),
            count(item_price), count(item_cnt_day), count(received_at)] AS filled
    FROM sales_without_nan
    UNION ALL
    SELECT 'item_catalog', count(*), ['item_id', 'item_name', 'item_category_id'],
        ['bigint', 'string', 'bigint'], [count(item_id), count(item_name), count(item_category_id)]
    FROM item_catalog
    UNION ALL
    SELECT 'shops', count(*), ['shop_id', 'shop_name'],
        ['bigint', 'string'], [count(shop_id), count(shop_name)]
    FROM shops
    UNION ALL
    SELECT 'item_categories', count(*), ['item_category_id', 'item_category_name'],
        ['bigint', 'string'], [count(item_category_id), count(item_category_name)]
    FROM item_categories
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no,
    unnest(kinds) AS data_type, n_rows, unnest(filled) AS n_non_null
FROM counts
