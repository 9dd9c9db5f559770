SELECT
    id,
    if(fips = 6037, 'los_angeles', 'other') AS side,
    if(fips = 6037, 1, 0) AS county_Los_Angeles,
    fips,
    regionidcity,
    taxvaluedollarcnt
FROM ${properties}
