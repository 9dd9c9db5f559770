WITH errors AS (SELECT regionidcity, logerror FROM ${sold_properties} WHERE logerror IS NOT NULL)
SELECT
    regionidcity,
    count(*) AS n,
    avg(logerror) AS mean_logerror,
    median(abs(logerror)) AS median_abs_logerror,
    CASE WHEN min(logerror) < max(logerror) THEN
        (avg(logerror) - (SELECT avg(logerror) FROM errors)) / (stddev_samp(logerror) / sqrt(n))
    END AS t_statistic
FROM errors
GROUP BY regionidcity
