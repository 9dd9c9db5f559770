SELECT
    regionidcity,
    count(*) AS n,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM (SELECT *, calculatedfinishedsquarefeet AS x, taxvaluedollarcnt AS y FROM ${properties})
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY regionidcity
