-- Each distinct WBS date text with the first day of its MMyyyy month.
WITH t AS (SELECT ReceivedDate AS raw_value FROM wbs_landing UNION SELECT VendorShipDate FROM wbs_landing)
SELECT raw_value,
       CASE WHEN regexp_full_match(raw_value, '(0[1-9]|1[0-2])[0-9]{4}') AND substr(raw_value, 3, 4) <> '0000'
            THEN make_date(CAST(substr(raw_value, 3, 4) AS INTEGER), CAST(substr(raw_value, 1, 2) AS INTEGER), 1) END AS parsed
FROM t
