-- One row per property record and measure.
SELECT id, split, column_name, x
FROM ${property_features}
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt, landtaxvaluedollarcnt,
    taxamount, structuretaxvaluedollarcnt, lotsizesquarefeet, yearbuilt, latitude, longitude
))
