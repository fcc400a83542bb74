-- Violations of the users table's declared constraints.
WITH n AS (SELECT count(*) AS rows FROM app_users)
SELECT 'id' AS column_name, 'NOT NULL' AS constraint_type, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations, CAST((SELECT rows FROM n) AS BIGINT) AS rows FROM app_users
UNION ALL SELECT 'id', 'UNIQUE', (SELECT count(*) FROM (SELECT id FROM app_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), (SELECT rows FROM n)
UNION ALL SELECT 'username', 'NOT NULL', count(*) FILTER (WHERE username IS NULL), (SELECT rows FROM n) FROM app_users
UNION ALL SELECT 'username', 'UNIQUE', (SELECT count(*) FROM (SELECT username FROM app_users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)), (SELECT rows FROM n)
UNION ALL SELECT 'username', 'MAX LENGTH', count(*) FILTER (WHERE length(username) > 50), (SELECT rows FROM n) FROM app_users
UNION ALL SELECT 'email', 'UNIQUE', (SELECT count(*) FROM (SELECT email FROM app_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)), (SELECT rows FROM n)
UNION ALL SELECT 'email', 'MAX LENGTH', count(*) FILTER (WHERE length(email) > 255), (SELECT rows FROM n) FROM app_users
UNION ALL SELECT 'age', 'CHECK', count(*) FILTER (WHERE age < 0), (SELECT rows FROM n) FROM app_users
