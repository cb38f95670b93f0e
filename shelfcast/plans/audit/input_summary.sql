-- uses: scope_sales
SELECT count(*) AS n_sales,
    (SELECT count(*) FROM (DESCRIBE daily_sales)) AS n_sales_columns,
    (SELECT count(*) FROM scope_sales) AS n_scoped_sales,
    (SELECT count(*) FROM item_categories) AS n_categories,
    (SELECT count(*) FROM forecast_requests) AS n_requests,
    max(shop_id) AS max_shop_id,
    max(date_block_num) AS max_date_block_num,
    max(item_id) AS max_item_id,
    (SELECT max(item_category_id) FROM item_catalog) AS max_item_category_id
FROM daily_sales
