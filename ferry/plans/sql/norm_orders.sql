-- Normalized orders: orphans dropped first, then the first row per order id by
-- customer, date, amount and the other columns (NULL first).
WITH valid AS (
    SELECT * FROM stg_orders o
    WHERE ORDER_ID IS NOT NULL
      AND (CUST_ID IS NULL OR EXISTS (SELECT 1 FROM stg_customers c WHERE c.CUST_ID = o.CUST_ID))
)
SELECT ORDER_ID AS order_id, CUST_ID AS cust_id, ORDER_DT AS order_dt,
       CAST(CASE WHEN AMOUNT > 99999999.99 THEN 99999999.99 WHEN AMOUNT < -99999999.99 THEN -99999999.99 ELSE AMOUNT END AS DECIMAL(10,2)) AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY ORDER_ID ORDER BY CUST_ID NULLS FIRST, ORDER_DT NULLS FIRST,
             AMOUNT NULLS FIRST, STATUS NULLS FIRST, PAY_MODE NULLS FIRST, CHANNEL NULLS FIRST, SHIP_CITY NULLS FIRST,
             SHIP_DT NULLS FIRST, DISC_PCT NULLS FIRST, TAX_AMT NULLS FIRST, CURRENCY NULLS FIRST, REP_ID NULLS FIRST,
             INV_NO NULLS FIRST, REMARKS NULLS FIRST, UPD_BY NULLS FIRST, UPD_DT NULLS FIRST) AS rn
      FROM valid)
WHERE rn = 1
