-- uses: prepare_model_inputs
WITH guesses AS (
    SELECT baseline, label, CASE baseline
        WHEN 'zero' THEN 0 * label
        WHEN 'train_mean' THEN
            0 * label + (SELECT avg(label) FROM prepare_model_inputs WHERE split = 'train')
        WHEN 'last_month' THEN item_cnt
        ELSE shop_item_mean
    END AS prediction
    FROM unnest(['zero', 'train_mean', 'last_month', 'pair_mean']) AS names(baseline)
    LEFT JOIN prepare_model_inputs ON split = 'validation'
)
SELECT baseline, count(prediction) AS n_rows,
    sqrt(avg((prediction - label) ** 2)) AS rmse,
    avg(abs(prediction - label)) AS mae,
    coalesce(
        1 - rmse ** 2 / nullif(var_pop(label) FILTER (prediction IS NOT NULL), 0),
        (rmse = 0)::DOUBLE) AS r2
FROM guesses
GROUP BY baseline
