-- One row per clean home and ordered pair of explored columns. x and y are null together.
WITH explored AS MATERIALIZED ${explored_values}
SELECT
    a.county,
    a.column_name AS column_x,
    b.column_name AS column_y,
    if(b.x IS NULL, NULL, a.x) AS x,
    if(a.x IS NULL, NULL, b.x) AS y,
    a.bin AS bin_x,
    b.bin AS bin_y,
    a.place < b.place AS is_explored_pair,
    a.county_place < b.county_place AS is_county_pair,
    a.place <= 10 AND b.place > 10 AS is_feature_and_target
FROM explored a JOIN explored b
    ON a.property_id IS NOT DISTINCT FROM b.property_id
    AND a.prediction_id IS NOT DISTINCT FROM b.prediction_id
