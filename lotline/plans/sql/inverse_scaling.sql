WITH measures AS (SELECT id, latitude, longitude, lotsizesquarefeet FROM ${properties}),
scaled(id, latitude_scaled, longitude_scaled, lotsizesquarefeet_scaled) AS (
    SELECT
        id,
        (COLUMNS(* EXCLUDE id) - min(COLUMNS(* EXCLUDE id)) OVER ()) / coalesce(
            nullif(max(COLUMNS(* EXCLUDE id)) OVER () - min(COLUMNS(* EXCLUDE id)) OVER (), 0), 1
        )
    FROM measures
)
SELECT * FROM scaled JOIN measures USING (id)
