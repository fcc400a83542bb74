-- Every staging customer with the id of its city member (NULL for a missing city).
WITH m AS (
    SELECT lower(CITY) AS member_key FROM stg_customers WHERE CITY IS NOT NULL AND CITY <> '' GROUP BY lower(CITY)
), ids AS (
    SELECT member_key, CAST(row_number() OVER (ORDER BY member_key) AS INTEGER) AS city_id FROM m
)
SELECT c.CUST_ID, c.CITY, ids.city_id
FROM stg_customers c LEFT JOIN ids ON ids.member_key = lower(c.CITY) AND c.CITY <> ''
