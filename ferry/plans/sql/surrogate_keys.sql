-- Dense ids 1..n per lookup table in lower-cased member order.
WITH v AS (
    SELECT 'cities' AS dimension, CITY AS val FROM stg_customers WHERE CITY IS NOT NULL AND CITY <> ''
    UNION ALL
    SELECT 'departments', DEPT FROM stg_employees WHERE DEPT IS NOT NULL AND DEPT <> ''
), m AS (
    SELECT dimension, lower(val) AS member_key, min(val) AS name FROM v GROUP BY dimension, lower(val)
)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY member_key) AS INTEGER) AS id, name
FROM m
