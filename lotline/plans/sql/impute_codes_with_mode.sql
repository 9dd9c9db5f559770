WITH codes AS (
    SELECT id, split, name, code
    FROM ${property_features}
    UNPIVOT INCLUDE NULLS (code FOR name IN (regionidzip, regionidcity, censustractandblock))
),
modes AS (
    SELECT name, code AS fill FROM codes WHERE split = 'train' AND code IS NOT NULL
    GROUP BY name, code
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, code) = 1
),
filled AS (SELECT *, coalesce(code, fill) AS x FROM codes LEFT JOIN modes USING (name))
SELECT
    id,
    split,
    max(x) FILTER (name = 'regionidzip') AS regionidzip,
    max(x) FILTER (name = 'regionidcity') AS regionidcity,
    max(x) FILTER (name = 'censustractandblock') AS censustractandblock,
    (count(x) - count(code))::INT AS filled_count
FROM filled
GROUP BY id, split
