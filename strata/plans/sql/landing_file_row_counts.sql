-- Rows and distinct rows (NULL equal to NULL) per landed file of every landing zone.
SELECT 'orders' AS zone, _source_file, count(*) AS row_count,
       count(DISTINCT (order_number, customer_id, order_date, sales, unit_price, state)) AS distinct_rows
FROM sales_orders_raw GROUP BY _source_file
UNION ALL
SELECT 'customers', _source_file, count(*),
       count(DISTINCT (customer_id, customer_name, customer_city, signup_date))
FROM customers GROUP BY _source_file
UNION ALL
SELECT 'ubs', _source_file, count(*),
       count(DISTINCT (RPOH_NUM, RPOH_VEN, RPOH_BUY, RPOH_RCVDAT, RPOH_VENINV, RPOH_WHSNAM, RPOH_SHPDAT,
                       RPOH_PALLETS_1, RPOH_CUBE_1, RPOH_WEIGHT_1, RPOH_CASES_1))
FROM ubs_landing GROUP BY _source_file
UNION ALL
SELECT 'wbs', _source_file, count(*),
       count(DISTINCT (PONumber, VendorAcctNumber, BuyerCode, ReceivedDate, VendorInvNumber, WarehouseOfVendor,
                       VendorShipDate, ShippedPallets, ShippedCubes, ShippedWeight, ShippedCases, VendorName,
                       VendorAddress, VendorCity, VendorState, VendorZip, VendorRoute))
FROM wbs_landing GROUP BY _source_file
