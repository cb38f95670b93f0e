-- uses: sales_without_nan
WITH sales AS (
    SELECT *,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND sale_date NOT LIKE '0000%' THEN try_cast(sale_date AS DATE) END AS sold_on,
        row_number() OVER (
            PARTITION BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day
        ) AS copy_no
    FROM sales_without_nan
), tallies AS (
    SELECT count(*) AS n_rows, MAP {
        'null_key': count(*) FILTER (date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL),
        'unknown_shop': count(shop_id) FILTER (shop_id NOT IN (SELECT shop_id FROM shops)),
        'unknown_item': count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM item_catalog)),
        'month_out_of_range': count(*) FILTER (date_block_num < 0 OR date_block_num > 33),
        'bad_price': count(*) FILTER (coalesce(item_price, 0) <= 0),
        'missing_units': count(*) - count(item_cnt_day),
        'bad_date': count(*) - count(sold_on),
        'month_mismatch':
            count(*) FILTER (date_diff('month', DATE '2013-01-01', sold_on) <> date_block_num),
        'repeated_sale': count(*) FILTER (copy_no > 1)} AS checks
    FROM sales
    UNION ALL
    SELECT count(*), MAP {
        'bad_category': count(*) - count(*) FILTER (
            item_category_id IN (SELECT item_category_id FROM item_categories))}
    FROM item_catalog
    UNION ALL
    SELECT count(*), MAP {
        'unknown_request_key': count(*) FILTER (shop_id NOT IN (SELECT shop_id FROM shops)
            OR item_id NOT IN (SELECT item_id FROM item_catalog)),
        'repeated_pair': count(*) - count(DISTINCT (shop_id, item_id))}
    FROM forecast_requests
)
SELECT unnest(map_keys(checks)) AS check_name, n_rows, unnest(map_values(checks)) AS n_bad
FROM tallies
