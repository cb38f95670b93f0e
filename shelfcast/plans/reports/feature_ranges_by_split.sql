-- uses: prepare_model_inputs
WITH stacked AS (
    SELECT split, feature, value, CASE WHEN isfinite(value) THEN value END AS finite
    FROM prepare_model_inputs
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('price|cnt|transactions|trend|mean')))
), train AS (
    SELECT feature, min(finite) AS low, max(finite) AS high
    FROM stacked WHERE split = 'train' GROUP BY feature
)
SELECT split, feature, count(finite) AS n_finite, count(*) FILTER (isinf(value)) AS n_infinite,
    count(*) FILTER (value IS NULL) AS n_null,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
    count(*) FILTER (finite < low - 1e-6 OR finite > high + 1e-6) AS n_outside_train
FROM stacked LEFT JOIN train USING (feature)
GROUP BY ALL
