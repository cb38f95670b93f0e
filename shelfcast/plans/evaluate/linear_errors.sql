-- uses: linear_forecast
SELECT split, count(prediction) AS n_rows, count(*) - count(prediction) AS n_skipped,
    sqrt(avg((prediction - label) ** 2)) AS rmse,
    avg(abs(prediction - label)) AS mae,
    coalesce(
        1 - rmse ** 2 / nullif(var_pop(label) FILTER (prediction IS NOT NULL), 0),
        (rmse = 0)::DOUBLE) AS r2
FROM linear_forecast
WHERE split <> 'scoring'
GROUP BY split
