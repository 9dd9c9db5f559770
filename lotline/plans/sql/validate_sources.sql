WITH p AS (
    SELECT *, count(parcelid) OVER (PARTITION BY parcelid) AS copies FROM ${properties}
),
s AS (
    SELECT *, count(parcelid) OVER (PARTITION BY parcelid) AS copies FROM ${sales}
),
property_checks AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (parcelid IS NULL) AS property_null_parcel,
        count(*) FILTER (copies > 1) AS property_repeated_parcel,
        count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS property_no_coordinates,
        count(*) FILTER (
            airconditioningtypeid IS NOT NULL AND airconditioningtypeid
                NOT IN (SELECT airconditioningtypeid FROM airconditioningtype)
            OR architecturalstyletypeid IS NOT NULL AND architecturalstyletypeid
                NOT IN (SELECT architecturalstyletypeid FROM architecturalstyletype)
            OR buildingclasstypeid IS NOT NULL AND buildingclasstypeid
                NOT IN (SELECT buildingclasstypeid FROM buildingclasstype)
            OR heatingorsystemtypeid IS NOT NULL AND heatingorsystemtypeid
                NOT IN (SELECT heatingorsystemtypeid FROM heatingorsystemtype)
            OR propertylandusetypeid IS NOT NULL AND propertylandusetypeid
                NOT IN (SELECT propertylandusetypeid FROM propertylandusetype)
            OR storytypeid IS NOT NULL AND storytypeid
                NOT IN (SELECT storytypeid FROM storytype)
            OR typeconstructiontypeid IS NOT NULL AND typeconstructiontypeid
                NOT IN (SELECT typeconstructiontypeid FROM typeconstructiontype)
        ) AS property_unknown_code
    FROM p
),
sale_checks AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (NOT EXISTS (FROM p WHERE p.parcelid = s.parcelid))
            AS prediction_no_property,
        count(*) FILTER (copies > 1) AS prediction_repeated_parcel,
        count(*) FILTER (logerror IS NULL) AS prediction_null_logerror,
        count(*) FILTER (transaction_date IS NULL) AS prediction_bad_date
    FROM s
)
SELECT check_name, rows_checked, rows_failed
FROM property_checks UNPIVOT (rows_failed FOR check_name IN (COLUMNS(* EXCLUDE rows_checked)))
UNION ALL
SELECT check_name, rows_checked, rows_failed
FROM sale_checks UNPIVOT (rows_failed FOR check_name IN (COLUMNS(* EXCLUDE rows_checked)))
