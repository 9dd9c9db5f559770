SELECT
    county,
    column_x,
    column_y,
    count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ${explored_pairs}
WHERE is_county_pair AND county IS NOT NULL
GROUP BY county, column_x, column_y
