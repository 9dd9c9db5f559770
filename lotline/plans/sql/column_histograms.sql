WITH counts AS (
    SELECT column_name, low, high, bin, count(*) AS n
    FROM ${explored_values}
    WHERE x IS NOT NULL
    GROUP BY ALL
),
bins AS (SELECT DISTINCT column_name, low, high, unnest(range(20))::INT AS bin FROM counts)
SELECT
    column_name,
    bin,
    low + bin * (high - low) / 20 AS lower_edge,
    low + (bin + 1) * (high - low) / 20 AS upper_edge,
    coalesce(n, 0) AS row_count
FROM bins LEFT JOIN counts USING (column_name, low, high, bin)
