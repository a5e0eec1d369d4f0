-- Landing rows and date fields whose non-NULL text does not parse with the feed's format.
WITH u AS (
  SELECT 'UBS' AS source_flag, RPOH_NUM AS po_number, f.field, f.raw_value, _source_file AS source_file
  FROM ubs_landing, (VALUES ('ReceivedDate'), ('VendorShipDate')) AS n(field),
       LATERAL (SELECT n.field, CASE n.field WHEN 'ReceivedDate' THEN RPOH_RCVDAT ELSE RPOH_SHPDAT END AS raw_value) f
), w AS (
  SELECT 'WBS' AS source_flag, PONumber AS po_number, f.field, f.raw_value, _source_file AS source_file
  FROM wbs_landing, (VALUES ('ReceivedDate'), ('VendorShipDate')) AS n(field),
       LATERAL (SELECT n.field, CASE n.field WHEN 'ReceivedDate' THEN ReceivedDate ELSE VendorShipDate END AS raw_value) f
)
SELECT source_flag, po_number, field, raw_value, source_file FROM u
WHERE raw_value IS NOT NULL AND NOT coalesce(regexp_full_match(raw_value, '[0-9]{8}') AND substr(raw_value, 1, 4) <> '0000'
      AND CAST(try_strptime(raw_value, '%Y%m%d') AS DATE) IS NOT NULL, false)
UNION ALL
SELECT source_flag, po_number, field, raw_value, source_file FROM w
WHERE raw_value IS NOT NULL AND NOT (regexp_full_match(raw_value, '(0[1-9]|1[0-2])[0-9]{4}') AND substr(raw_value, 3, 4) <> '0000')
