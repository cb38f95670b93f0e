-- The pattern picks the fifteen features of type double.
-- uses: median_filled_rows
SELECT * FROM median_filled_rows WHERE split <> 'scoring'
UNION ALL
SELECT split, request_id, date_block_num, shop_id, item_id, year, month, label, has_history,
    coalesce(
        COLUMNS('price|cnt|transactions|trend|mean'),
        nullif(avg(COLUMNS('price|cnt|transactions|trend|mean')) OVER (), 'NaN'::DOUBLE))
FROM median_filled_rows WHERE split = 'scoring'
