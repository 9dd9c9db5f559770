-- Without the p-value, for which DuckDB has no function.
WITH levels AS (
    SELECT
        factor,
        count(y) AS size,
        avg(y) AS mean,
        count(y) * var_pop(y) AS squares,
        min(y) < max(y) AS varies,
        sum(sum(y)) OVER (PARTITION BY factor) / sum(count(y)) OVER (PARTITION BY factor) AS overall
    FROM (
        SELECT factor, level, if(level IS NULL, NULL, taxvaluedollarcnt) AS y
        FROM (
            SELECT
                county,
                regionidcity::VARCHAR AS regionidcity,
                regionidzip::VARCHAR AS regionidzip,
                taxvaluedollarcnt
            FROM ${property_features}
        )
        UNPIVOT INCLUDE NULLS (level FOR factor IN (county, regionidcity, regionidzip))
    )
    GROUP BY factor, level
),
totals AS (
    SELECT
        factor,
        sum(size)::BIGINT AS n,
        count(mean) AS group_count,
        sum(size * (mean - overall) ** 2) AS b,
        CASE WHEN count(mean) > 1 AND bool_or(varies) THEN sum(squares) END AS w
    FROM levels
    GROUP BY factor
)
SELECT
    factor, n, group_count,
    (b / (group_count - 1)) / (w / (n - group_count)) AS f_statistic,
    b / (b + w) AS eta_squared
FROM totals
