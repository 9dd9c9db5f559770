WITH filled AS (
    SELECT *, coalesce(x, median(x) FILTER (split = 'train') OVER (PARTITION BY column_name)) AS y
    FROM ${property_measures}
    WHERE column_name NOT IN ('bathroomcnt', 'bedroomcnt', 'yearbuilt', 'latitude', 'longitude')
)
SELECT
    id,
    split,
    max(y) FILTER (column_name = 'taxamount') AS taxamount,
    max(y) FILTER (column_name = 'taxvaluedollarcnt') AS taxvaluedollarcnt,
    max(y) FILTER (column_name = 'landtaxvaluedollarcnt') AS landtaxvaluedollarcnt,
    max(y) FILTER (column_name = 'structuretaxvaluedollarcnt') AS structuretaxvaluedollarcnt,
    max(y) FILTER (column_name = 'calculatedfinishedsquarefeet') AS calculatedfinishedsquarefeet,
    max(y) FILTER (column_name = 'lotsizesquarefeet') AS lotsizesquarefeet,
    (count(y) - count(x))::INT AS filled_count
FROM filled
GROUP BY id, split
