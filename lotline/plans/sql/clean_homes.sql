SELECT
    property_id, prediction_id, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, latitude,
    longitude, lotsizesquarefeet, regionidcity, regionidcounty, regionidzip, unitcnt, yearbuilt,
    structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount,
    censustractandblock, logerror, transactiondate, heatingorsystemdesc, propertylandusedesc,
    CASE fips WHEN 6037 THEN 'Los_Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END AS county,
    2017 - yearbuilt AS age,
    taxamount / nullif(taxvaluedollarcnt, 0) AS taxrate,
    taxvaluedollarcnt / calculatedfinishedsquarefeet AS dollars_per_sqft,
    CASE
        WHEN yearbuilt = min(yearbuilt) OVER () THEN NULL
        WHEN yearbuilt <= 1970 THEN printf('(%.1f, 1970.0]', min(yearbuilt) OVER ())
        WHEN yearbuilt <= 2000 THEN '(1970.0, 2000.0]'
        ELSE printf('(2000.0, %.1f]', max(yearbuilt) OVER ())
    END AS age_bin,
    abs(logerror) AS abs_logerror
FROM ${cleaning_stages}
WHERE stages_passed = 10
