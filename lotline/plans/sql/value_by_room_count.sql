SELECT
    feature,
    x AS room_count,
    count(*) AS n,
    avg(y) AS mean_value,
    quantile_cont(y, 0.25) AS q1,
    quantile_cont(y, 0.5) AS median_value,
    quantile_cont(y, 0.75) AS q3
FROM ${sizes_and_values}
WHERE feature IN ('bedroomcnt', 'bathroomcnt') AND x IS NOT NULL
GROUP BY feature, x
