-- Rows repeating another row in every column, per staging table.
SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM stg_customers) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stg_customers)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM stg_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_customers)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'orders', (SELECT count(*) FROM stg_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_orders)),
       (SELECT count(*) FROM stg_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_orders))
UNION ALL
SELECT 'employees', (SELECT count(*) FROM stg_employees), (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_employees)),
       (SELECT count(*) FROM stg_employees) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_employees))
UNION ALL
SELECT 'products', (SELECT count(*) FROM stg_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_products)),
       (SELECT count(*) FROM stg_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_products))
