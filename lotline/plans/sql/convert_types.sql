WITH raw AS (
    SELECT *, [
        bedroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt, yearbuilt
    ] AS numbers
    FROM ${sold_properties}
),
converted AS (
    SELECT *, [CASE WHEN x = floor(x) THEN try_cast(x AS BIGINT) END FOR x IN numbers] AS whole
    FROM raw
)
SELECT
    property_id,
    prediction_id,
    whole[1] AS bedroom,
    bathroomcnt AS bathroom,
    whole[2] AS square_ft,
    whole[3] AS lot_size,
    whole[4] AS tax_value,
    whole[5] AS year_built,
    transaction_date,
    (list_count(numbers) - list_count(whole))::INT
        + (transactiondate IS NOT NULL AND transaction_date IS NULL)::INT AS failed_count
FROM converted
