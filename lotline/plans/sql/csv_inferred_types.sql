WITH fields AS (
    SELECT *, CASE
        WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(field AS DOUBLE)
    END AS number
    FROM ${property_fields}
)
SELECT
    column_name,
    position,
    count(record) AS row_count,
    count(field) AS non_null_count,
    count(field) > 0 AND count(field) = count(number) AS is_numeric,
    CASE WHEN is_numeric THEN min(number) END AS min_value,
    CASE WHEN is_numeric THEN max(number) END AS max_value
FROM ${property_columns} LEFT JOIN fields USING (column_name)
GROUP BY column_name, position
