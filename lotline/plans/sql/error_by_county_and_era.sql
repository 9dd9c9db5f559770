SELECT
    county,
    age_bin,
    count(*) AS row_count,
    avg(logerror) AS mean_logerror,
    median(abs_logerror) AS median_abs_logerror
FROM ${clean_homes}
GROUP BY county, age_bin
