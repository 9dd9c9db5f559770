SELECT
    id,
    split,
    (
        COLUMNS(* EXCLUDE (id, split))
        - min(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER ()
    ) / coalesce(nullif(
        max(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER ()
        - min(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER (), 0
    ), 1)
FROM (
    SELECT
        id, split, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, dollars_per_sqft,
        latitude, longitude, structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt,
        taxamount, age, taxrate
    FROM ${property_features}
)
