-- Referential integrity of each reference between staging tables.
WITH refs AS (
    SELECT 'orders' AS child_table, 'CUST_ID' AS child_column, 'customers' AS parent_table, 'CUST_ID' AS parent_column,
           o.CUST_ID AS v, o.CUST_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers p WHERE p.CUST_ID = o.CUST_ID) AS orphan
    FROM stg_orders o
    UNION ALL
    SELECT 'orders', 'REP_ID', 'employees', 'EMP_ID', o.REP_ID,
           o.REP_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_employees p WHERE p.EMP_ID = o.REP_ID)
    FROM stg_orders o
    UNION ALL
    SELECT 'employees', 'MGR_ID', 'employees', 'EMP_ID', e.MGR_ID,
           e.MGR_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_employees p WHERE p.EMP_ID = e.MGR_ID)
    FROM stg_employees e
)
SELECT child_table, child_column, parent_table, parent_column,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT v) FILTER (WHERE orphan) AS BIGINT) AS orphan_values
FROM refs
GROUP BY child_table, child_column, parent_table, parent_column
