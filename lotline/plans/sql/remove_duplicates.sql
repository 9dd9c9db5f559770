SELECT lowest_id AS id, parcelid, assessmentyear, taxamount, copies
FROM (SELECT * EXCLUDE id, min(id) AS lowest_id, count(*) AS copies FROM ${properties} GROUP BY ALL)
