-- Normalized employees: first row per id, name fitted, department resolved to its id.
WITH m AS (
    SELECT lower(DEPT) AS member_key FROM stg_employees WHERE DEPT IS NOT NULL AND DEPT <> '' GROUP BY lower(DEPT)
), ids AS (
    SELECT member_key, CAST(row_number() OVER (ORDER BY member_key) AS INTEGER) AS dept_id FROM m
), f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EMP_ID ORDER BY EMP_NAME NULLS FIRST, DEPT NULLS FIRST,
                   DOJ NULLS FIRST, ACTIVE NULLS FIRST, SALARY NULLS FIRST, MGR_ID NULLS FIRST, CITY NULLS FIRST,
                   EMAIL NULLS FIRST, PHONE NULLS FIRST) AS rn
                   FROM stg_employees WHERE EMP_ID IS NOT NULL) WHERE rn = 1
)
SELECT f.EMP_ID AS emp_id, coalesce(substring(f.EMP_NAME, 1, 50), '') AS emp_name, ids.dept_id,
       f.DOJ AS doj, f.ACTIVE AS active
FROM f LEFT JOIN ids ON ids.member_key = lower(f.DEPT) AND f.DEPT <> ''
