WITH places AS (
    SELECT
        *,
        min(longitude) OVER ()
            + b * coalesce(nullif(max(longitude) OVER () - min(longitude) OVER (), 0), 1) AS x,
        min(latitude) OVER ()
            + a * coalesce(nullif(max(latitude) OVER () - min(latitude) OVER (), 0), 1) AS y
    FROM ${scaled_places}
    JOIN ${nearest_centroid} USING (id)
    JOIN ${standing_centres} USING (cluster)
)
SELECT
    cluster,
    count(*) AS row_count,
    min(longitude) AS longitude_min,
    max(longitude) AS longitude_max,
    avg(longitude) AS longitude_mean,
    stddev_pop(longitude) AS longitude_std,
    any_value(x) AS longitude_centre,
    min(latitude) AS latitude_min,
    max(latitude) AS latitude_max,
    avg(latitude) AS latitude_mean,
    stddev_pop(latitude) AS latitude_std,
    any_value(y) AS latitude_centre
FROM places
GROUP BY cluster
