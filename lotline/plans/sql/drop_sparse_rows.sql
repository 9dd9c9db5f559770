SELECT id, parcelid, count(field)::INT AS non_null_count, count(*)::INT AS kept_columns
FROM ${property_fields} JOIN properties_2017 ON id = record
WHERE column_name IN (SELECT column_name FROM ${drop_sparse_columns} WHERE kept)
GROUP BY id, parcelid
HAVING count(field) >= round_even(0.9::DOUBLE * count(*), 0)
