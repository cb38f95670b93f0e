-- uses: unfilled_rows, median_filled_rows, filled_rows
WITH steps AS (
    SELECT 0 AS step, * FROM unfilled_rows
    UNION ALL BY NAME SELECT 1 AS step, * FROM median_filled_rows
    UNION ALL BY NAME SELECT 2 AS step, * FROM filled_rows
)
SELECT split, feature,
    count(*) FILTER (step = 0) AS n_rows,
    count(*) FILTER (step = 0 AND value IS NULL) AS n_missing,
    count(value) FILTER (step = 1) - count(value) FILTER (step = 0) AS n_median,
    count(value) FILTER (step = 2) - count(value) FILTER (step = 1) AS n_mean,
    count(*) FILTER (step = 2 AND value IS NULL) AS n_unfilled
FROM steps
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('price|cnt|transactions|trend|mean')))
GROUP BY ALL
