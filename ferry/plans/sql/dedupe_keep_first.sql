-- One staging customer per id: the row whose other columns are smallest, NULL first.
SELECT CUST_ID, NAME, CITY, PHONE, EMAIL, ADDRESS, STATE, PINCODE, CREDIT_LIM, OPENED, ACTIVE, NOTES
FROM (SELECT *, row_number() OVER (PARTITION BY CUST_ID ORDER BY NAME ASC NULLS FIRST, CITY ASC NULLS FIRST, PHONE ASC NULLS FIRST, EMAIL ASC NULLS FIRST, ADDRESS ASC NULLS FIRST, STATE ASC NULLS FIRST, PINCODE ASC NULLS FIRST, CREDIT_LIM ASC NULLS FIRST, OPENED ASC NULLS FIRST, ACTIVE ASC NULLS FIRST, NOTES ASC NULLS FIRST) AS rn
      FROM stg_customers WHERE CUST_ID IS NOT NULL)
WHERE rn = 1
