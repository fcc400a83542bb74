-- Every repeated staging key with its row count and number of distinct whole rows.
WITH v AS (
    SELECT 'customers' AS table_name, CUST_ID AS key_value, count(*) AS cnt FROM stg_customers GROUP BY CUST_ID, NAME, CITY, PHONE, EMAIL, ADDRESS, STATE, PINCODE, CREDIT_LIM, OPENED, ACTIVE, NOTES
    UNION ALL SELECT 'orders' AS table_name, ORDER_ID AS key_value, count(*) AS cnt FROM stg_orders GROUP BY ORDER_ID, CUST_ID, ORDER_DT, AMOUNT, STATUS, PAY_MODE, CHANNEL, SHIP_CITY, SHIP_DT, DISC_PCT, TAX_AMT, CURRENCY, REP_ID, INV_NO, REMARKS, UPD_BY, UPD_DT
    UNION ALL SELECT 'employees' AS table_name, EMP_ID AS key_value, count(*) AS cnt FROM stg_employees GROUP BY EMP_ID, EMP_NAME, DEPT, DOJ, ACTIVE, SALARY, MGR_ID, CITY, EMAIL, PHONE
    UNION ALL SELECT 'products' AS table_name, PROD_ID AS key_value, count(*) AS cnt FROM stg_products GROUP BY PROD_ID, PROD_NAME, CATEGORY, PRICE, STOCK, UNIT, HSN_CODE, ACTIVE
)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, CAST(sum(cnt) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_versions, count(*) = 1 AS exact_copies
FROM v
GROUP BY table_name, key_value
HAVING sum(cnt) > 1
