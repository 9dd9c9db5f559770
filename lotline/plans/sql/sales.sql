-- The sales, with NaN as null, their valid date and the set that their id gives.
SELECT
    id,
    parcelid,
    if(isnan(logerror), NULL, logerror) AS logerror,
    transactiondate,
    CASE
        WHEN regexp_full_match(transactiondate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND NOT starts_with(transactiondate, '0000')
        THEN try_cast(transactiondate AS DATE)
    END AS transaction_date,
    CASE
        WHEN (id % 25 + 25) % 25 < 14 THEN 'train'
        WHEN (id % 25 + 25) % 25 < 20 THEN 'validate'
        ELSE 'test'
    END AS split
FROM predictions_2017
