-- City and department members: values equal after lower-casing, NULL and '' skipped.
WITH v AS (
    SELECT 'cities' AS dimension, CITY AS val FROM stg_customers WHERE CITY IS NOT NULL AND CITY <> ''
    UNION ALL
    SELECT 'departments', DEPT FROM stg_employees WHERE DEPT IS NOT NULL AND DEPT <> ''
)
SELECT dimension, lower(val) AS member_key, min(val) AS name,
       CAST(count(DISTINCT val) AS INTEGER) AS variants, CAST(count(*) AS BIGINT) AS source_rows
FROM v
GROUP BY dimension, lower(val)
