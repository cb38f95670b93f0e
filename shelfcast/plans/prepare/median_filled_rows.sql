-- The pattern picks the fifteen features of type double.
-- uses: unfilled_rows
SELECT split, request_id, date_block_num, shop_id, item_id, year, month, label, has_history,
    coalesce(
        COLUMNS('price|cnt|transactions|trend|mean'),
        nullif(
            median(COLUMNS('price|cnt|transactions|trend|mean')) OVER (PARTITION BY split, shop_id),
            'NaN'::DOUBLE))
FROM unfilled_rows
