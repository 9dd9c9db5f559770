WITH RECURSIVE fenced AS (
    SELECT id, 0 AS fences, [
        bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt,
        landtaxvaluedollarcnt, taxamount
    ] AS measures
    FROM ${properties}
    UNION ALL
    SELECT id, fences + 1, measures
    FROM (
        SELECT *, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
        FROM (SELECT *, measures[fences + 1] AS x FROM fenced)
    )
    WHERE x > q1 - 1.5 * (q3 - q1) AND x < q3 + 1.5 * (q3 - q1)
)
SELECT
    id,
    measures[1] AS bathroomcnt,
    measures[2] AS bedroomcnt,
    measures[3] AS calculatedfinishedsquarefeet,
    measures[4] AS taxvaluedollarcnt,
    measures[5] AS landtaxvaluedollarcnt,
    measures[6] AS taxamount
FROM fenced
WHERE fences = 6
