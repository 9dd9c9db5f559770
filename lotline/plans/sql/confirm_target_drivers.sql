WITH features AS (
    SELECT unnest([
        'calculatedfinishedsquarefeet', 'lotsizesquarefeet', 'bedroomcnt', 'bathroomcnt', 'latitude', 'longitude'
    ]) AS feature
),
points AS MATERIALIZED (
    SELECT feature, x, taxvaluedollarcnt AS y, (prediction_id % 25 + 25) % 25 AS remainder
    FROM ${clean_homes}
    UNPIVOT (x FOR feature IN (
        calculatedfinishedsquarefeet, lotsizesquarefeet, bedroomcnt, bathroomcnt, latitude, longitude
    ))
),
lines AS (
    SELECT
        feature, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_sxx(y, x) AS sxx, avg(y) AS mean
    FROM points
    WHERE remainder < 14
    GROUP BY feature
    HAVING count(*) >= 3 AND min(x) < max(x)
),
errors AS (
    SELECT *, remainder < 14 AS in_train, remainder BETWEEN 14 AND 19 AS in_validate, y - intercept - slope * x AS miss
    FROM features LEFT JOIN points USING (feature) LEFT JOIN lines USING (feature)
)
SELECT
    feature,
    count(*) FILTER (in_train) AS train_rows,
    count(*) FILTER (in_validate) AS validate_rows,
    slope,
    intercept,
    1.959964 * sqrt(sum(miss ** 2) FILTER (in_train) / (train_rows - 2) / sxx) AS slope_margin,
    1 - sum(miss ** 2) FILTER (in_validate) / nullif(sum((y - mean) ** 2) FILTER (in_validate), 0) AS validate_gain,
    coalesce(abs(slope) > slope_margin AND validate_gain > 0, false) AS confirmed
FROM errors
GROUP BY feature, slope, intercept, sxx
