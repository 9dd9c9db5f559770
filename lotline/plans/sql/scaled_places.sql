-- The properties that have latitude, longitude and age, with those scaled to the range 0 to 1.
WITH complete AS (
    SELECT id, latitude, longitude, age FROM ${property_features}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND age IS NOT NULL
),
scaled(id, latitude_scaled, longitude_scaled, age_scaled) AS (
    SELECT
        id,
        (COLUMNS(* EXCLUDE id) - min(COLUMNS(* EXCLUDE id)) OVER ()) / coalesce(
            nullif(max(COLUMNS(* EXCLUDE id)) OVER () - min(COLUMNS(* EXCLUDE id)) OVER (), 0), 1
        )
    FROM complete
)
SELECT * FROM complete JOIN scaled USING (id)
