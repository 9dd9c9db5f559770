WITH homes AS (SELECT (COLUMNS(*) IS NULL)::INT FROM ${acquire_homes}),
counts AS (SELECT list_sum(list_value(*COLUMNS(*)))::INT AS num_cols_missing FROM homes)
SELECT num_cols_missing, 100 * num_cols_missing / 45 AS pct_cols_missing, count(*) AS num_rows
FROM counts
GROUP BY num_cols_missing
