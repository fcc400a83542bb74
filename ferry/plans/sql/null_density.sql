-- Share of NULL cells per staging table; sparse when above 30%.
WITH s AS (
    SELECT 'customers' AS table_name, count(*) AS rows, 12 AS columns, (count(*) - count(CUST_ID)) + (count(*) - count(NAME)) + (count(*) - count(CITY)) + (count(*) - count(PHONE)) + (count(*) - count(EMAIL)) + (count(*) - count(ADDRESS)) + (count(*) - count(STATE)) + (count(*) - count(PINCODE)) + (count(*) - count(CREDIT_LIM)) + (count(*) - count(OPENED)) + (count(*) - count(ACTIVE)) + (count(*) - count(NOTES)) AS null_cells FROM stg_customers
    UNION ALL SELECT 'orders' AS table_name, count(*) AS rows, 17 AS columns, (count(*) - count(ORDER_ID)) + (count(*) - count(CUST_ID)) + (count(*) - count(ORDER_DT)) + (count(*) - count(AMOUNT)) + (count(*) - count(STATUS)) + (count(*) - count(PAY_MODE)) + (count(*) - count(CHANNEL)) + (count(*) - count(SHIP_CITY)) + (count(*) - count(SHIP_DT)) + (count(*) - count(DISC_PCT)) + (count(*) - count(TAX_AMT)) + (count(*) - count(CURRENCY)) + (count(*) - count(REP_ID)) + (count(*) - count(INV_NO)) + (count(*) - count(REMARKS)) + (count(*) - count(UPD_BY)) + (count(*) - count(UPD_DT)) AS null_cells FROM stg_orders
    UNION ALL SELECT 'employees' AS table_name, count(*) AS rows, 10 AS columns, (count(*) - count(EMP_ID)) + (count(*) - count(EMP_NAME)) + (count(*) - count(DEPT)) + (count(*) - count(DOJ)) + (count(*) - count(ACTIVE)) + (count(*) - count(SALARY)) + (count(*) - count(MGR_ID)) + (count(*) - count(CITY)) + (count(*) - count(EMAIL)) + (count(*) - count(PHONE)) AS null_cells FROM stg_employees
    UNION ALL SELECT 'products' AS table_name, count(*) AS rows, 8 AS columns, (count(*) - count(PROD_ID)) + (count(*) - count(PROD_NAME)) + (count(*) - count(CATEGORY)) + (count(*) - count(PRICE)) + (count(*) - count(STOCK)) + (count(*) - count(UNIT)) + (count(*) - count(HSN_CODE)) + (count(*) - count(ACTIVE)) AS null_cells FROM stg_products
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(columns AS INTEGER) AS columns,
       CAST(rows * columns AS BIGINT) AS cells, CAST(null_cells AS BIGINT) AS null_cells,
       CAST(CASE WHEN rows * columns = 0 THEN 0 ELSE floor(100 * null_cells / (rows * columns)) END AS INTEGER) AS null_pct,
       null_cells * 10 > rows * columns * 3 AS sparse
FROM s
