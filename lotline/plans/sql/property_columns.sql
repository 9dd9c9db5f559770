-- The columns of the property table, numbered from 0.
SELECT column_name, (row_number() OVER () - 1)::INT AS position
FROM (DESCRIBE properties_2017)
