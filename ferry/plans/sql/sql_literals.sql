-- Each staging customer row as a SQL value tuple with quoted, escaped literals.
SELECT CUST_ID,
       '(' || concat_ws(', ',
           coalesce(CAST(CUST_ID AS VARCHAR), 'NULL'),
           coalesce('''' || replace(replace(NAME, '\', '\\'), '''', '''''') || '''', 'NULL'),
           coalesce('''' || replace(replace(CITY, '\', '\\'), '''', '''''') || '''', 'NULL'),
           coalesce('''' || replace(replace(PHONE, '\', '\\'), '''', '''''') || '''', 'NULL'),
           coalesce('''' || replace(replace(EMAIL, '\', '\\'), '''', '''''') || '''', 'NULL'),
           coalesce('''' || replace(replace(ADDRESS, '\', '\\'), '''', '''''') || '''', 'NULL'),
           coalesce('''' || replace(replace(STATE, '\', '\\'), '''', '''''') || '''', 'NULL'),
           coalesce('''' || replace(replace(PINCODE, '\', '\\'), '''', '''''') || '''', 'NULL'),
           coalesce(CAST(CREDIT_LIM AS VARCHAR), 'NULL'),
           coalesce('''' || strftime(OPENED, '%Y-%m-%d') || '''', 'NULL'),
           coalesce(CASE WHEN ACTIVE THEN '1' WHEN NOT ACTIVE THEN '0' END, 'NULL'),
           coalesce('''' || replace(replace(NOTES, '\', '\\'), '''', '''''') || '''', 'NULL')
       ) || ')' AS row_sql
FROM stg_customers
