-- Customer values fitted to the normalized columns: name NOT NULL and at most 50
-- characters, phone at most 20.
SELECT CUST_ID AS cust_id, coalesce(substring(NAME, 1, 50), '') AS name, substring(PHONE, 1, 20) AS phone
FROM stg_customers
WHERE CUST_ID IS NOT NULL
