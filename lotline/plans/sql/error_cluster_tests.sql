-- Without the p-value, for which DuckDB has no function.
WITH errors AS (
    SELECT target, y, coalesce(cluster, -1) AS own, unnest([0, 1, 2, 3]) AS tested
    FROM (
        SELECT cluster, logerror, abs(logerror) AS abs_logerror
        FROM ${sold_properties} JOIN ${nearest_centroid} ON id = property_id
    )
    UNPIVOT (y FOR target IN (logerror, abs_logerror))
),
sides AS (
    SELECT
        target,
        tested AS cluster,
        count(y) FILTER (own = tested) AS n_in,
        count(y) FILTER (own <> tested) AS n_out,
        avg(y) FILTER (own = tested) AS mean_in,
        avg(y) FILTER (own <> tested) AS mean_out,
        var_samp(y) FILTER (own = tested) / n_in AS a,
        var_samp(y) FILTER (own <> tested) / n_out AS b
    FROM errors
    GROUP BY target, tested
)
SELECT
    * EXCLUDE (a, b),
    (mean_in - mean_out) / sqrt(nullif(a + b, 0)) AS t_statistic,
    nullif(a + b, 0) ** 2 / (a ** 2 / (n_in - 1) + b ** 2 / (n_out - 1)) AS degrees_of_freedom
FROM sides
WHERE n_in > 0
