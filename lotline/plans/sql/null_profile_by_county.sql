SELECT
    county,
    column_name,
    count(*) AS row_count,
    count(*) - count(field) AS number_missing_rows,
    number_missing_rows / row_count AS percent_rows_missing
FROM ${property_fields} JOIN ${property_features} ON id = record
GROUP BY county, column_name
