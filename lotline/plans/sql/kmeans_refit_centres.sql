WITH RECURSIVE places AS MATERIALIZED ${scaled_places},
centres AS (
    SELECT 0 AS round_number, cluster, 0::BIGINT AS row_count, 0::DOUBLE AS inertia, a, b, c
    FROM ${standing_centres}
    UNION ALL
    SELECT
        round_number + 1,
        cluster,
        count(distance),
        coalesce(sum(distance), 0),
        coalesce(avg(latitude_scaled), a),
        coalesce(avg(longitude_scaled), b),
        coalesce(avg(age_scaled), c)
    FROM centres
    LEFT JOIN (
        SELECT
            places.*,
            cluster,
            (latitude_scaled - a) ** 2 + (longitude_scaled - b) ** 2 + (age_scaled - c) ** 2
                AS distance
        FROM places, centres
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, cluster) = 1
    ) USING (cluster)
    WHERE round_number < 10
    GROUP BY round_number, cluster, a, b, c
)
SELECT * RENAME (a AS latitude_scaled, b AS longitude_scaled, c AS age_scaled)
FROM centres
WHERE round_number > 0
