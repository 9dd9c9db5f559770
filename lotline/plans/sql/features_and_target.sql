SELECT
    property_id, prediction_id, split, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet,
    latitude, longitude, logerror
FROM ${sold_properties}
