WITH RECURSIVE strengths(strength, k) AS (VALUES ('mild', 1.5::DOUBLE), ('lenient', 3::DOUBLE)),
steps AS (
    SELECT *, unnest(range(1, 8))::INT AS step, unnest([
        'bathroomcnt', 'bedroomcnt', 'calculatedfinishedsquarefeet', 'taxvaluedollarcnt',
        'landtaxvaluedollarcnt', 'taxamount', 'logerror'
    ]) AS column_name
    FROM strengths
),
incoming AS (
    SELECT unnest([1.5, 3]::DOUBLE[]) AS k, 1 AS step, [
        bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt,
        landtaxvaluedollarcnt, taxamount, logerror
    ] AS measures
    FROM ${sold_properties}
    UNION ALL
    SELECT k, step + 1, measures
    FROM (
        SELECT
            *,
            quantile_cont(x, 0.25) OVER (PARTITION BY k) AS q1,
            quantile_cont(x, 0.75) OVER (PARTITION BY k) AS q3
        FROM (SELECT *, measures[step] AS x FROM incoming)
    )
    WHERE x > q1 - k * (q3 - q1) AND x < q3 + k * (q3 - q1)
),
figures AS (
    SELECT
        k,
        step,
        quantile_cont(measures[step], 0.25) AS q1,
        quantile_cont(measures[step], 0.75) AS q3,
        count(*) AS rows_in,
        count(*) - count(measures[step]) AS rows_null
    FROM incoming
    GROUP BY k, step
)
SELECT
    strength, step, column_name, q1, q3,
    q1 - k * (q3 - q1) AS lower_fence,
    q3 + k * (q3 - q1) AS upper_fence,
    coalesce(rows_in, 0) AS rows_in,
    coalesce(rows_null, 0) AS rows_null,
    coalesce(rows_kept, 0) AS rows_kept
FROM steps
LEFT JOIN figures USING (k, step)
LEFT JOIN (SELECT k, step - 1 AS step, rows_in AS rows_kept FROM figures) USING (k, step)
