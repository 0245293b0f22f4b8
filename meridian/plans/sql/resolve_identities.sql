WITH RECURSIVE c AS (
  SELECT record_id, NULLIF(lower(trim(email)), '') AS e, ip_address || '|' || lower(first_name) || '|' || lower(last_name) AS p FROM contacts
), k AS (
  SELECT record_id, CASE WHEN NOT starts_with(e, 'noreply@') THEN e END AS e, p FROM c
), edges AS (
  SELECT a.record_id AS a, b.record_id AS b FROM k a JOIN k b ON a.e = b.e
  UNION SELECT a.record_id, b.record_id FROM k a JOIN k b ON a.p = b.p
), reach(a, b) AS (
  SELECT record_id, record_id FROM k
  UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
), g AS (SELECT a AS record_id, MIN(b) AS root FROM reach GROUP BY 1),
u AS (SELECT DISTINCT user_id FROM (SELECT user_id FROM users UNION ALL SELECT user_id FROM members) WHERE user_id IS NOT NULL),
r AS (
  SELECT 'contact' AS record_type, record_id, 'contact-' || root AS identity_id, k.e FROM k JOIN g USING (record_id)
  UNION ALL
  SELECT 'user', user_id, COALESCE('contact-' || root, 'user-' || user_id), NULL
  FROM u LEFT JOIN users USING (user_id) LEFT JOIN g ON g.record_id = contact_record_id
), n AS (
  SELECT identity_id, COUNT(*) AS records, COUNT(DISTINCT e) AS emails, COUNT(*) FILTER (record_type = 'user') AS users FROM r GROUP BY 1
)
SELECT record_type, record_id, identity_id, records, emails, users, emails > 1 OR users > 1 AS is_conflict FROM r JOIN n USING (identity_id)
