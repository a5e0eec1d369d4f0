-- UBS rows whose vendor id matches no master id as exact text, and whether the id with
-- leading zeros restored to six characters would match.
SELECT RPOH_NUM, RPOH_VEN, _source_file,
       CASE WHEN RPOH_VEN IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM mdm_vendor v
                         WHERE v.VendorId = CASE WHEN length(u.RPOH_VEN) >= 6 THEN u.RPOH_VEN
                                                 ELSE lpad(u.RPOH_VEN, 6, '0') END) END AS trimmed_match
FROM ubs_landing u
WHERE RPOH_VEN IS NULL OR NOT EXISTS (SELECT 1 FROM mdm_vendor v WHERE v.VendorId = u.RPOH_VEN)
