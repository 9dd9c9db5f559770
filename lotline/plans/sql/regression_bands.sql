WITH lines AS (
    SELECT
        feature, n, slope, intercept,
        min(x) AS low,
        max(x) AS high,
        avg(x) AS mean,
        regr_sxx(y, x) AS sxx,
        sqrt(sum((y - intercept - slope * x) ** 2) / (n - 2)) AS s,
        unnest(range(100))::INT AS point
    FROM ${explored_pairs} JOIN ${regression_lines} ON feature = column_x
    WHERE column_y = 'logerror' AND n >= 3 AND slope IS NOT NULL
    GROUP BY feature, n, slope, intercept
)
SELECT
    feature,
    point,
    low + point * (high - low) / 99 AS x,
    intercept + slope * x AS fitted,
    fitted - 1.959964 * s * sqrt(1 / n + (x - mean) ** 2 / sxx) AS lower_bound,
    fitted + 1.959964 * s * sqrt(1 / n + (x - mean) ** 2 / sxx) AS upper_bound
FROM lines
