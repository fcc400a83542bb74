-- Normalized customers: first row per id, name fitted, city resolved to its id.
WITH m AS (
    SELECT lower(CITY) AS member_key FROM stg_customers WHERE CITY IS NOT NULL AND CITY <> '' GROUP BY lower(CITY)
), ids AS (
    SELECT member_key, CAST(row_number() OVER (ORDER BY member_key) AS INTEGER) AS city_id FROM m
), f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CUST_ID ORDER BY NAME NULLS FIRST, CITY NULLS FIRST,
                   PHONE NULLS FIRST, EMAIL NULLS FIRST, ADDRESS NULLS FIRST, STATE NULLS FIRST, PINCODE NULLS FIRST,
                   CREDIT_LIM NULLS FIRST, OPENED NULLS FIRST, ACTIVE NULLS FIRST, NOTES NULLS FIRST) AS rn
                   FROM stg_customers WHERE CUST_ID IS NOT NULL) WHERE rn = 1
)
SELECT f.CUST_ID AS cust_id, coalesce(substring(f.NAME, 1, 50), '') AS name, ids.city_id,
       substring(f.PHONE, 1, 20) AS phone
FROM f LEFT JOIN ids ON ids.member_key = lower(f.CITY) AND f.CITY <> ''
