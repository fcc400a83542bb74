-- Staging orders whose non-NULL customer id matches no staging customer.
SELECT ORDER_ID, CUST_ID, ORDER_DT, AMOUNT
FROM stg_orders o
WHERE CUST_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.CUST_ID = o.CUST_ID)
