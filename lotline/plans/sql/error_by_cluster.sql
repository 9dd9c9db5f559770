SELECT
    cluster,
    count(*) AS n,
    avg(logerror) AS mean_logerror,
    stddev_samp(logerror) AS std_logerror,
    median(logerror) AS median_logerror,
    median(abs(logerror)) AS median_abs_logerror
FROM ${sold_properties} JOIN ${nearest_centroid} ON id = property_id
WHERE logerror IS NOT NULL
GROUP BY cluster
