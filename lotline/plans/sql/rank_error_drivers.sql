WITH features AS (
    SELECT
        column_y AS target,
        column_x AS feature,
        count(x) AS n,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
        correlation ** 2 AS r_squared
    FROM ${explored_pairs}
    WHERE is_feature_and_target
    GROUP BY column_y, column_x
)
SELECT
    *,
    row_number() OVER (PARTITION BY target ORDER BY round(r_squared, 14) DESC NULLS LAST, feature)::INT
        AS driver_rank
FROM features
