-- The intercept and slopes as one list, by Gauss-Jordan elimination on the normal equations.
-- This holds where the best fit is unique, that is, where no feature is a mix of the others.
-- uses: minmax_scaled_features
WITH RECURSIVE design AS (
    SELECT [1, item_cnt, item_cnt_shifted1, item_trend, mean_item_cnt, shop_mean, label] AS v
    FROM minmax_scaled_features WHERE split = 'train'
), reduced(step, i, j, entry) AS (
    SELECT 0, i, j, fsum(v[i] * v[j]) FROM design, range(1, 7) a(i), range(1, 8) b(j) GROUP BY i, j
    UNION ALL
    SELECT step + 1, i, j, CASE WHEN i = step + 1 THEN scaled ELSE entry - factor * scaled END
    FROM (
        SELECT *, max(entry) FILTER (j = step + 1) OVER (PARTITION BY i) AS factor,
            max(entry) FILTER (i = step + 1) OVER (PARTITION BY j)
                / max(entry) FILTER (i = step + 1 AND j = i) OVER () AS scaled
        FROM reduced WHERE step < 6)
)
SELECT list(entry ORDER BY i) AS w FROM reduced WHERE step = 6 AND j = 7
