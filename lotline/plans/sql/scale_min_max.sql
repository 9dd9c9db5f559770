SELECT
    id,
    (COLUMNS(* EXCLUDE id) - min(COLUMNS(* EXCLUDE id)) OVER ()) / coalesce(
        nullif(max(COLUMNS(* EXCLUDE id)) OVER () - min(COLUMNS(* EXCLUDE id)) OVER (), 0), 1
    )
FROM (
    SELECT
        id, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, latitude, longitude,
        taxvaluedollarcnt
    FROM ${properties}
)
