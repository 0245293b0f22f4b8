WITH newest AS (
  SELECT * FROM namespace_extracts WHERE uploaded_at = (SELECT MAX(uploaded_at) FROM namespace_extracts)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY namespace_id ORDER BY updated_at DESC, owner_id, created_at, namespace_type) = 1
), paid AS (
  SELECT namespace_id, MIN(run_start) AS paid_at FROM {namespace_plan_runs} WHERE plan_name IN ('premium', 'ultimate') GROUP BY 1
), l AS (
  SELECT n.namespace_id, n.owner_id, t.trial_seen_at, p.paid_at, (n.created_at AT TIME ZONE 'UTC')::DATE AS born
  FROM newest n JOIN {namespace_lineage} g ON g.namespace_id = n.namespace_id AND g.ultimate_parent_id = n.namespace_id
  JOIN {trial_conversion} t ON t.namespace_id = n.namespace_id JOIN users u ON u.user_id = n.owner_id AND u.user_state = 'active'
  LEFT JOIN paid p ON p.namespace_id = n.namespace_id
  WHERE n.namespace_type = 'Group' AND (p.paid_at IS NULL OR p.paid_at >= t.trial_seen_at)
), s AS (
  SELECT l.namespace_id, list_sort(list(DISTINCT e.stage_name)) AS stages
  FROM l JOIN {unify_events} e ON e.top_namespace_id = l.namespace_id
  WHERE e.plan_at_event IN ('free', 'trial') AND e.event_created_at::DATE BETWEEN born AND born + 365
    AND (paid_at IS NULL OR e.event_created_at::DATE <= paid_at::DATE)
  GROUP BY 1
)
SELECT l.namespace_id, l.owner_id, l.trial_seen_at, l.paid_at, COALESCE(stages, []) AS stages, COALESCE(len(stages), 0)::INTEGER AS stage_count,
       1 + (SELECT COUNT(DISTINCT user_id) FROM members m WHERE m.namespace_id = l.namespace_id AND m.requested_at IS NULL AND m.user_id <> l.owner_id) AS users
FROM l LEFT JOIN s USING (namespace_id)
