-- Vendor ids on two or more master rows, with distinct addresses and the UBS rows they multiply.
SELECT VendorId, count(*) AS master_rows, count(DISTINCT VendorAddress) AS distinct_addresses,
       (SELECT count(*) FROM ubs_landing u WHERE u.RPOH_VEN = m.VendorId) AS ubs_rows
FROM mdm_vendor m GROUP BY VendorId HAVING count(*) >= 2
