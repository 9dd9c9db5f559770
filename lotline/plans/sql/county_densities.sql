WITH observed AS MATERIALIZED (
    SELECT county, column_name, x AS value FROM ${explored_values} WHERE county_place IS NOT NULL
),
curves AS (
    SELECT
        county,
        column_name,
        count(*) AS n,
        stddev_samp(value) * count(*) ** (-0.2) AS bandwidth,
        min(value) - 3 * bandwidth AS low,
        max(value) + 3 * bandwidth AS high,
        unnest(range(200))::INT AS point
    FROM observed
    GROUP BY county, column_name
    HAVING min(value) < max(value)
),
points AS (SELECT *, low + point * (high - low) / 199 AS x FROM curves)
SELECT
    county, column_name, point, n, bandwidth, x,
    avg(exp(-(((x - value) / bandwidth) ** 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM points JOIN observed USING (county, column_name)
GROUP BY county, column_name, point, n, bandwidth, x
