-- Normalized products: first row per id (other columns smallest, NULL first).
SELECT PROD_ID AS prod_id, coalesce(substring(PROD_NAME, 1, 50), '') AS prod_name,
       CAST(CASE WHEN PRICE > 99999999.99 THEN 99999999.99 WHEN PRICE < -99999999.99 THEN -99999999.99 ELSE PRICE END AS DECIMAL(10,2)) AS price,
       STOCK AS stock
FROM (SELECT *, row_number() OVER (PARTITION BY PROD_ID ORDER BY PROD_NAME NULLS FIRST, CATEGORY NULLS FIRST,
             PRICE NULLS FIRST, STOCK NULLS FIRST, UNIT NULLS FIRST, HSN_CODE NULLS FIRST, ACTIVE NULLS FIRST) AS rn
      FROM stg_products WHERE PROD_ID IS NOT NULL)
WHERE rn = 1
