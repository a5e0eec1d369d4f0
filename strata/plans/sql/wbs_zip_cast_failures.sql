-- Distinct WBS ZIP texts that do not become a 64-bit number, with counts and a five-digit prefix.
SELECT VendorZip, count(*) AS row_count,
       CASE WHEN regexp_full_match(substr(trim(VendorZip), 1, 5), '[0-9]{5}') THEN substr(trim(VendorZip), 1, 5) END AS zip5
FROM wbs_landing
WHERE VendorZip IS NOT NULL
  AND NOT coalesce(regexp_full_match(trim(VendorZip), '[+-]?[0-9]+') AND TRY_CAST(trim(VendorZip) AS BIGINT) IS NOT NULL, false)
GROUP BY VendorZip
