WITH nearest AS (
    SELECT
        id,
        cluster,
        (latitude_scaled - a) ** 2 + (longitude_scaled - b) ** 2 + (age_scaled - c) ** 2
            AS squared_distance
    FROM ${scaled_places}, ${standing_centres}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY squared_distance, cluster) = 1
)
SELECT id, cluster, squared_distance FROM properties_2017 LEFT JOIN nearest USING (id)
