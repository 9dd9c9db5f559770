-- Without the p-value, for which DuckDB has no function.
SELECT
    feature,
    count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    CASE WHEN n >= 3 AND abs(correlation) < 1 - 1e-14
        THEN correlation * sqrt((n - 2) / (1 - correlation ** 2))
    END AS t_statistic
FROM ${sizes_and_values}
GROUP BY feature
