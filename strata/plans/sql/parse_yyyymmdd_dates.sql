-- Each distinct UBS date text with its strict yyyyMMdd date.
WITH t AS (SELECT RPOH_RCVDAT AS raw_value FROM ubs_landing UNION SELECT RPOH_SHPDAT FROM ubs_landing)
SELECT raw_value,
       CASE WHEN regexp_full_match(raw_value, '[0-9]{8}') AND substr(raw_value, 1, 4) <> '0000'
            THEN CAST(try_strptime(raw_value, '%Y%m%d') AS DATE) END AS parsed
FROM t
