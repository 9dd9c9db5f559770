-- One row per property record and column, with the value as text; null if it is missing or empty.
SELECT record, column_name, nullif(field, '') AS field
FROM (SELECT id AS record, CAST(COLUMNS(*) AS VARCHAR) FROM ${properties})
UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE record)))
