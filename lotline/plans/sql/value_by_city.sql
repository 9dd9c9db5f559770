SELECT
    regionidcity,
    count(*) AS row_count,
    median(taxvaluedollarcnt) AS median_value,
    median(dollars_per_sqft) AS median_dollars_per_sqft,
    median(taxrate) AS median_taxrate
FROM ${property_features}
GROUP BY regionidcity
