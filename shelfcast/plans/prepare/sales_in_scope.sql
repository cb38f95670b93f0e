-- uses: sales_without_nan
SELECT s.*, c.item_category_id
FROM sales_without_nan s LEFT JOIN item_catalog c ON c.item_id = s.item_id
WHERE s.shop_id IN (SELECT shop_id FROM forecast_requests)
    AND s.item_id IN (SELECT item_id FROM forecast_requests)
