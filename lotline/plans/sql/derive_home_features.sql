SELECT id, county, age, taxrate, dollars_per_sqft, CASE
    WHEN yearbuilt = min(yearbuilt) OVER () THEN NULL
    WHEN yearbuilt <= 1970 THEN printf('(%.1f, 1970.0]', min(yearbuilt) OVER ())
    WHEN yearbuilt <= 2000 THEN '(1970.0, 2000.0]'
    WHEN yearbuilt > 2000 THEN printf('(2000.0, %.1f]', max(yearbuilt) OVER ())
END AS age_bin
FROM ${property_features}
