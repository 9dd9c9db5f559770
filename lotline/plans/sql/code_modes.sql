WITH counts AS (
    SELECT column_name, code, count(code) AS n, max(count(code)) OVER (PARTITION BY column_name) AS top
    FROM properties_2017
    UNPIVOT INCLUDE NULLS (code FOR column_name IN (
        regionidzip, regionidcity, censustractandblock, propertylandusetypeid, heatingorsystemtypeid
    ))
    GROUP BY column_name, code
)
SELECT
    column_name,
    sum(n)::BIGINT AS n,
    min(code) FILTER (counts.n = top) AS mode_value,
    max(top) AS mode_count,
    count(code) FILTER (counts.n = top) AS tied_values
FROM counts
GROUP BY column_name
