WITH known AS (
  SELECT u.user_id, lower(trim(c.email)) AS email_key FROM users u JOIN contacts c ON c.record_id = u.contact_record_id WHERE c.email IS NOT NULL
), a AS (
  SELECT k.email_key, m.access_level, COALESCE(r.plan_name, 'free') AS plan
  FROM members m JOIN known k USING (user_id) JOIN {namespace_lineage} l ON l.namespace_id = m.namespace_id
  LEFT JOIN {namespace_plan_runs} r ON r.namespace_id = l.ultimate_parent_id AND r.run_end IS NULL
  WHERE m.requested_at IS NULL AND (m.expires_at IS NULL OR m.expires_at > TIMESTAMPTZ '2024-02-01 00:00:00+00')
), p AS (
  SELECT email_key, list_sort(list(DISTINCT plan)) AS member_plans, COALESCE(list_sort(list(DISTINCT plan) FILTER (access_level = 50)), []) AS owner_plans FROM a GROUP BY 1
)
SELECT g.email_key, g.first_name, COALESCE(g.last_name, 'Unknown') AS last_name, g.country, COALESCE(g.is_opted_in, false) AS is_opted_in,
       (SELECT COUNT(*) FROM known k WHERE k.email_key = g.email_key) AS users,
       COALESCE(member_plans, []) AS member_plans, COALESCE(owner_plans, []) AS owner_plans,
       COALESCE(list_contains(member_plans, 'premium') OR list_contains(member_plans, 'ultimate'), false) AS is_paid_tier
FROM {golden_contact} g LEFT JOIN p USING (email_key)
WHERE regexp_full_match(g.email_key, '[a-z0-9.+_%-]+@[a-z0-9.-]+\.[a-z]+')
