WITH homes AS (
    SELECT
        abs_logerror AS y, county, age_bin, regionidcity::VARCHAR AS regionidcity,
        regionidzip::VARCHAR AS regionidzip, heatingorsystemdesc, propertylandusedesc
    FROM ${clean_homes}
),
levels AS (
    SELECT
        factor,
        count(*) * (avg(y) - (SELECT avg(y) FROM homes)) ** 2 AS across,
        count(*) * var_pop(y) AS inside,
        min(y) < max(y) AS varies
    FROM homes UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE y)))
    GROUP BY factor, level
),
totals AS (
    SELECT
        factor,
        count(*) AS level_count,
        sum(across) AS b,
        CASE WHEN count(*) > 1 AND bool_or(varies) THEN sum(inside) END AS w
    FROM levels
    GROUP BY factor
)
SELECT
    factor,
    coalesce(level_count, 0) AS level_count,
    b / (b + w) AS eta_squared,
    (b / (level_count - 1)) / (w / ((SELECT count(*) FROM homes) - level_count)) AS f_statistic,
    row_number() OVER (ORDER BY round(b / (b + w), 14) DESC NULLS LAST, factor)::INT AS driver_rank
FROM totals RIGHT JOIN (
    SELECT unnest([
        'county', 'age_bin', 'regionidcity', 'regionidzip', 'heatingorsystemdesc', 'propertylandusedesc'
    ]) AS factor
) USING (factor)
