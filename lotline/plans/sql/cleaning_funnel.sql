WITH stages AS (
    SELECT unnest(range(11))::INT AS step, unnest([
        'acquired', 'land_use', 'ranges', 'sparse_rows', 'bathroomcnt', 'bedroomcnt',
        'calculatedfinishedsquarefeet', 'taxvaluedollarcnt', 'landtaxvaluedollarcnt', 'taxamount',
        'logerror'
    ]) AS stage
),
counts AS (
    SELECT step, stage, count(stages_passed) AS rows_left
    FROM stages LEFT JOIN ${cleaning_stages} ON stages_passed >= step
    GROUP BY ALL
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step) - rows_left, 0) AS rows_removed FROM counts
