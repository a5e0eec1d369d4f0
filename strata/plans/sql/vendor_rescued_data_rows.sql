-- Vendor master rows carrying rescued text, with its length in characters.
SELECT VendorId, _rescued_data, CAST(length(_rescued_data) AS INTEGER) AS rescued_chars
FROM mdm_vendor WHERE _rescued_data IS NOT NULL
