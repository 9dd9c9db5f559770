SELECT
    column_name,
    total - present AS number_missing_rows,
    (total - present) / nullif(total, 0) AS percent_rows_missing
FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM ${acquire_homes})
UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE total)))
