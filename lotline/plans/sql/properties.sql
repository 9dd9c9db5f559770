-- The property records, with NaN as null.
SELECT * REPLACE (
    if(isnan(bathroomcnt), NULL, bathroomcnt) AS bathroomcnt,
    if(isnan(bedroomcnt), NULL, bedroomcnt) AS bedroomcnt,
    if(isnan(calculatedbathnbr), NULL, calculatedbathnbr) AS calculatedbathnbr,
    if(isnan(calculatedfinishedsquarefeet), NULL, calculatedfinishedsquarefeet)
        AS calculatedfinishedsquarefeet,
    if(isnan(finishedsquarefeet12), NULL, finishedsquarefeet12) AS finishedsquarefeet12,
    if(isnan(fullbathcnt), NULL, fullbathcnt) AS fullbathcnt,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(lotsizesquarefeet), NULL, lotsizesquarefeet) AS lotsizesquarefeet,
    if(isnan(rawcensustractandblock), NULL, rawcensustractandblock) AS rawcensustractandblock,
    if(isnan(roomcnt), NULL, roomcnt) AS roomcnt,
    if(isnan(unitcnt), NULL, unitcnt) AS unitcnt,
    if(isnan(yearbuilt), NULL, yearbuilt) AS yearbuilt,
    if(isnan(structuretaxvaluedollarcnt), NULL, structuretaxvaluedollarcnt)
        AS structuretaxvaluedollarcnt,
    if(isnan(taxvaluedollarcnt), NULL, taxvaluedollarcnt) AS taxvaluedollarcnt,
    if(isnan(landtaxvaluedollarcnt), NULL, landtaxvaluedollarcnt) AS landtaxvaluedollarcnt,
    if(isnan(taxamount), NULL, taxamount) AS taxamount
)
FROM properties_2017
