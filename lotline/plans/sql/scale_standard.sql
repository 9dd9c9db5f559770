SELECT
    id,
    (COLUMNS(* EXCLUDE id) - avg(COLUMNS(* EXCLUDE id)) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE id)) OVER (), 0), 1)
FROM (
    SELECT
        id, bathroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt,
        taxamount
    FROM ${properties}
)
