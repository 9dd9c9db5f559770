WITH described AS ${described_properties},
train AS (SELECT * FROM described WHERE split = 'train'),
with_levels AS (
    SELECT
        *,
        (SELECT list_sort(list_distinct(list(heatingorsystemdesc))) FROM train) AS heatings,
        (SELECT list_sort(list_distinct(list(propertylandusedesc))) FROM train) AS uses
    FROM described
)
SELECT
    id,
    split,
    coalesce(array_to_string([if(x = heatingorsystemdesc, '1', '0') FOR x IN heatings], ''), '')
        AS heating_indicators,
    coalesce(array_to_string([if(x = propertylandusedesc, '1', '0') FOR x IN uses], ''), '')
        AS land_use_indicators
FROM with_levels
