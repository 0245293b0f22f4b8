WITH e AS (
  SELECT *, date_trunc('month', event_created_at)::DATE AS m, event_created_at::DATE AS d FROM {unify_events}
  WHERE user_id IS NOT NULL AND event_created_at::DATE > last_day(event_created_at::DATE) - 28 AND event_created_at < DATE '2024-02-01'
), paid AS (
  SELECT m, top_namespace_id, plan_at_event IN ('premium', 'ultimate') AS is_paid FROM e
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m, top_namespace_id ORDER BY event_created_at DESC, event_id DESC) = 1
), j AS (
  SELECT e.*, unnest(['total', CASE WHEN is_paid THEN 'paid' ELSE 'free' END]) AS user_group
  FROM e JOIN paid p ON p.m = e.m AND p.top_namespace_id IS NOT DISTINCT FROM e.top_namespace_id
)
SELECT m AS activity_month, 'total' AS level, NULL AS stage_name, NULL AS event_name, user_group, COUNT(*) AS event_count, COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT top_namespace_id) AS namespaces FROM j GROUP BY m, user_group
UNION ALL
SELECT m, 'stage', stage_name, NULL, user_group, COUNT(*), COUNT(DISTINCT user_id), COUNT(DISTINCT top_namespace_id) FROM j GROUP BY m, stage_name, user_group
UNION ALL
SELECT m, 'event', stage_name, event_name, user_group, COUNT(*), COUNT(DISTINCT user_id), COUNT(DISTINCT top_namespace_id) FROM j GROUP BY m, stage_name, event_name, user_group
