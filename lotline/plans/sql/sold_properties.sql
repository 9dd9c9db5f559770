-- Every pair of a property record and a sale of its parcel.
SELECT
    p.id AS property_id,
    s.id AS prediction_id,
    p.* EXCLUDE (id, split),
    s.* EXCLUDE (id, parcelid)
FROM ${property_features} p
JOIN ${sales} s ON p.parcelid = s.parcelid
