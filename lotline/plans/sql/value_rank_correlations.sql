WITH ranks AS (
    SELECT
        feature,
        x,
        rank() OVER (PARTITION BY feature ORDER BY x)
            + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS rank_x,
        y,
        rank() OVER (PARTITION BY feature ORDER BY y)
            + (count(*) OVER (PARTITION BY feature, y) - 1) / 2 AS rank_y
    FROM ${sizes_and_values}
)
SELECT
    feature,
    count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN corr(rank_x, rank_y) FILTER (x IS NOT NULL)
    END AS rank_correlation
FROM ranks
GROUP BY feature
