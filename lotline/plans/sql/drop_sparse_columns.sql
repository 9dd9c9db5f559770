SELECT
    column_name,
    count(field) AS non_null_count,
    round_even(0.55::DOUBLE * count(record), 0)::BIGINT AS threshold,
    non_null_count >= threshold AS kept
FROM ${property_columns} LEFT JOIN ${property_fields} USING (column_name)
GROUP BY column_name
