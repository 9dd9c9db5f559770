SELECT id, split, logerror, CASE split
    WHEN 'train' THEN median(logerror) FILTER (split = 'train') OVER ()
    ELSE median(logerror) FILTER (split = 'validate') OVER ()
END AS baseline
FROM ${sales}
