-- Users rows at the latest schema: columns a row's version lacked are NULL.
SELECT id, username, created_at,
       CASE WHEN schema_version >= 2 THEN email END AS email,
       CASE WHEN schema_version >= 4 THEN age END AS age,
       CAST(4 AS INTEGER) AS schema_version
FROM app_users
