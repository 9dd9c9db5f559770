SELECT * EXCLUDE (county, age, taxrate, dollars_per_sqft, transaction_date, split) REPLACE (
    nullif(propertycountylandusecode, '') AS propertycountylandusecode,
    nullif(propertyzoningdesc, '') AS propertyzoningdesc,
    nullif(transactiondate, '') AS transactiondate,
    nullif(airconditioningdesc, '') AS airconditioningdesc,
    nullif(architecturalstyledesc, '') AS architecturalstyledesc,
    nullif(buildingclassdesc, '') AS buildingclassdesc,
    nullif(heatingorsystemdesc, '') AS heatingorsystemdesc,
    nullif(propertylandusedesc, '') AS propertylandusedesc,
    nullif(storydesc, '') AS storydesc,
    nullif(typeconstructiondesc, '') AS typeconstructiondesc
)
FROM ${sold_properties}
LEFT JOIN airconditioningtype USING (airconditioningtypeid)
LEFT JOIN architecturalstyletype USING (architecturalstyletypeid)
LEFT JOIN buildingclasstype USING (buildingclasstypeid)
LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
LEFT JOIN propertylandusetype USING (propertylandusetypeid)
LEFT JOIN storytype USING (storytypeid)
LEFT JOIN typeconstructiontype USING (typeconstructiontypeid)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
