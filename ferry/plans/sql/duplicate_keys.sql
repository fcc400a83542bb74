-- Per staging table: key values held by two or more rows (NULL keys form one value)
-- and rows beyond one per key value.
WITH g AS (
    SELECT 'customers' AS table_name, 'CUST_ID' AS key_column, count(*) AS cnt FROM stg_customers GROUP BY CUST_ID
    UNION ALL SELECT 'orders', 'ORDER_ID', count(*) FROM stg_orders GROUP BY ORDER_ID
    UNION ALL SELECT 'employees', 'EMP_ID', count(*) FROM stg_employees GROUP BY EMP_ID
    UNION ALL SELECT 'products', 'PROD_ID', count(*) FROM stg_products GROUP BY PROD_ID
)
SELECT table_name, key_column,
       CAST(count(*) FILTER (WHERE cnt > 1) AS BIGINT) AS duplicate_ids,
       CAST(sum(cnt) - count(*) AS BIGINT) AS surplus_rows,
       CASE WHEN count(*) FILTER (WHERE cnt > 1) > 0
            THEN 'Found ' || CAST(count(*) FILTER (WHERE cnt > 1) AS VARCHAR) || ' duplicate IDs' END AS details
FROM g
GROUP BY table_name, key_column
