SELECT county, column_x, column_y, bin_x, bin_y, count(*) AS row_count
FROM ${explored_pairs}
WHERE is_county_pair AND x IS NOT NULL
GROUP BY ALL
