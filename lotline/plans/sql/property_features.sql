-- The property records with their derived features and the set that their id gives.
SELECT
    *,
    CASE fips WHEN 6037 THEN 'Los_Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END AS county,
    2017 - yearbuilt AS age,
    taxamount / nullif(taxvaluedollarcnt, 0) AS taxrate,
    taxvaluedollarcnt / nullif(calculatedfinishedsquarefeet, 0) AS dollars_per_sqft,
    CASE
        WHEN (id % 25 + 25) % 25 < 14 THEN 'train'
        WHEN (id % 25 + 25) % 25 < 20 THEN 'validate'
        ELSE 'test'
    END AS split
FROM ${properties}
