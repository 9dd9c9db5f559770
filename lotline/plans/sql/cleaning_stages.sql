-- Every joined home, with the number of cleaning stages that it passes, from 0 to 10.
WITH RECURSIVE
homes AS MATERIALIZED (
    SELECT * REPLACE (
        coalesce(unitcnt, 1) AS unitcnt,
        coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc
    )
    FROM ${acquire_homes}
),
single_family AS (
    SELECT * FROM homes
    WHERE propertylandusetypeid IN (260, 261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)
),
in_range AS (
    SELECT * FROM single_family
    WHERE bedroomcnt < 8 AND bathroomcnt < 7 AND yearbuilt >= 1920
        AND calculatedfinishedsquarefeet > 800
),
fields AS (
    SELECT *
    FROM (SELECT property_id AS p, prediction_id AS s, CAST(COLUMNS(*) AS VARCHAR) FROM in_range)
    UNPIVOT (field FOR name IN (COLUMNS(* EXCLUDE (p, s))))
),
dense AS (
    SELECT name FROM fields GROUP BY name
    HAVING count(*) >= (SELECT round_even(0.55::DOUBLE * count(*), 0) FROM in_range)
),
filled AS (
    SELECT p AS property_id, s AS prediction_id FROM fields JOIN dense USING (name) GROUP BY p, s
    HAVING count(*) >= (SELECT round_even(0.7::DOUBLE * count(*), 0) FROM dense)
),
fenced AS (
    SELECT property_id, prediction_id, 0 AS fences, [
        bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt,
        landtaxvaluedollarcnt, taxamount, logerror
    ] AS measures
    FROM in_range JOIN filled USING (property_id, prediction_id)
    UNION ALL
    SELECT property_id, prediction_id, fences + 1, measures
    FROM (
        SELECT *, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
        FROM (SELECT *, measures[fences + 1] AS x FROM fenced)
    )
    WHERE x > q1 - 3 * (q3 - q1) AND x < q3 + 3 * (q3 - q1)
),
progress AS (
    SELECT property_id, prediction_id, count(*) AS stages
    FROM (
        SELECT property_id, prediction_id FROM single_family
        UNION ALL SELECT property_id, prediction_id FROM in_range
        UNION ALL SELECT property_id, prediction_id FROM fenced
    )
    GROUP BY ALL
)
SELECT homes.*, coalesce(stages, 0) AS stages_passed
FROM homes LEFT JOIN progress USING (property_id, prediction_id)
