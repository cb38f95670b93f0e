SELECT 'daily_sales' AS table_name, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE daily_sales)) AS n_columns
FROM daily_sales
UNION ALL
SELECT 'item_catalog', count(*), (SELECT count(*) FROM (DESCRIBE item_catalog))
FROM item_catalog
UNION ALL
SELECT 'shops', count(*), (SELECT count(*) FROM (DESCRIBE shops))
FROM shops
UNION ALL
SELECT 'item_categories', count(*), (SELECT count(*) FROM (DESCRIBE item_categories))
FROM item_categories
UNION ALL
SELECT 'forecast_requests', count(*), (SELECT count(*) FROM (DESCRIBE forecast_requests))
FROM forecast_requests
UNION ALL
SELECT 'submission_template', count(*), (SELECT count(*) FROM (DESCRIBE submission_template))
FROM submission_template
