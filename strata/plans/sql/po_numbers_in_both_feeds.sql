-- PO numbers sent on both feeds, with row counts per feed and a same-vendor flag.
WITH u AS (SELECT RPOH_NUM AS po_number, count(*) AS ubs_rows FROM ubs_landing WHERE RPOH_NUM IS NOT NULL GROUP BY 1),
     w AS (SELECT PONumber AS po_number, count(*) AS wbs_rows FROM wbs_landing WHERE PONumber IS NOT NULL GROUP BY 1)
SELECT u.po_number, u.ubs_rows, w.wbs_rows,
       EXISTS (SELECT 1 FROM ubs_landing a JOIN wbs_landing b ON a.RPOH_VEN = b.VendorAcctNumber
               WHERE a.RPOH_NUM = u.po_number AND b.PONumber = u.po_number) AS same_vendor
FROM u JOIN w ON u.po_number = w.po_number
