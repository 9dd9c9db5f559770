SELECT
    column_x AS feature,
    count(x) AS n,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM ${explored_pairs}
WHERE is_feature_and_target AND column_y = 'logerror'
GROUP BY column_x
