-- One row per clean home and explored column, with its bin among twenty of equal width.
-- A blank home keeps every column present when there are no others.
WITH measures AS (
    SELECT
        property_id,
        prediction_id,
        county,
        column_name,
        x,
        min(x) OVER (PARTITION BY column_name) AS low,
        max(x) OVER (PARTITION BY column_name) AS high
    FROM (FROM ${clean_homes} UNION ALL BY NAME SELECT NULL AS county)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, dollars_per_sqft, latitude,
        longitude, taxvaluedollarcnt, taxamount, age, taxrate, abs_logerror, logerror
    ))
)
SELECT
    *,
    CASE x WHEN low THEN 0 WHEN high THEN 19 ELSE floor(20 * (x - low) / (high - low)) END::INT AS bin,
    list_position([
        'bathroomcnt', 'bedroomcnt', 'calculatedfinishedsquarefeet', 'dollars_per_sqft', 'latitude',
        'longitude', 'taxvaluedollarcnt', 'taxamount', 'age', 'taxrate', 'abs_logerror', 'logerror'
    ], column_name) AS place,
    list_position(
        ['age', 'latitude', 'longitude', 'dollars_per_sqft', 'calculatedfinishedsquarefeet'],
        column_name
    ) AS county_place
FROM measures
