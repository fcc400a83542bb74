-- Users rows returned to the first schema version.
SELECT id, username, created_at, CAST(1 AS INTEGER) AS schema_version FROM app_users
