-- The same model over unscaled features, with its slopes by feature name.
-- uses: linear_coefficients
SELECT sum(coalesce(-slope * train_min, coefficient)) AS intercept,
    map_from_entries(list((term, slope))) AS slopes
FROM (SELECT *, coefficient / (train_max - train_min) AS slope FROM linear_coefficients)
