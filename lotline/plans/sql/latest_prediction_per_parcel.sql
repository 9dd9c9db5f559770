SELECT
    parcelid,
    id AS prediction_id,
    transaction_date,
    logerror,
    count(*) OVER (PARTITION BY parcelid) AS prediction_count
FROM ${sales}
WHERE parcelid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY transaction_date DESC NULLS LAST, id DESC) = 1
