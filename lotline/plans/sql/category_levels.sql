SELECT
    column_name,
    level,
    (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS level_index,
    count(*) AS row_count
FROM ${described_properties}
UNPIVOT (level FOR column_name IN (
    airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc,
    propertylandusedesc, storydesc, typeconstructiondesc
))
GROUP BY column_name, level
