-- Each distinct WBS ZIP text with its whole-number value.
SELECT VendorZip,
       CASE WHEN regexp_full_match(trim(VendorZip), '[+-]?[0-9]+') THEN TRY_CAST(trim(VendorZip) AS BIGINT) END AS zip_number
FROM (SELECT DISTINCT VendorZip FROM wbs_landing)
