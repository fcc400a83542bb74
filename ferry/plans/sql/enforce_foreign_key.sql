-- Staging orders whose customer exists, or whose customer id is NULL.
SELECT ORDER_ID, CUST_ID, ORDER_DT, AMOUNT
FROM stg_orders o
WHERE CUST_ID IS NULL OR EXISTS (SELECT 1 FROM stg_customers c WHERE c.CUST_ID = o.CUST_ID)
