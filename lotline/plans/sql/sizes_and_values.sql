-- One row per property record and size feature, with its tax value. x and y are null together.
SELECT
    feature,
    if(taxvaluedollarcnt IS NULL, NULL, size) AS x,
    if(size IS NULL, NULL, taxvaluedollarcnt) AS y
FROM ${properties}
UNPIVOT INCLUDE NULLS (
    size FOR feature IN (calculatedfinishedsquarefeet, lotsizesquarefeet, bedroomcnt, bathroomcnt)
)
