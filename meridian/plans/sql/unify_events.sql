WITH RECURSIVE entities AS (
  SELECT work_item_id AS id, CASE WHEN item_type = 'MergeRequest' THEN 'merge_request_creation'
      WHEN len(list_filter(labels, lambda x: lower(x) = 'incident')) > 0 THEN 'incident_labeled_issues'
      ELSE 'issue_creation_other' END AS event_name, project_id, namespace_id, author_id AS user_id, created_at
  FROM work_items
  UNION ALL
  SELECT n.note_id, CASE WHEN item_type = 'Issue' THEN 'issue_note_creation' ELSE 'merge_request_note_creation' END,
         project_id, namespace_id, n.author_id, n.created_at
  FROM (SELECT *, unnest(notes) AS n FROM work_items)
  UNION ALL
  SELECT pipeline_id, 'ci_pipeline_creation', project_id, namespace_id, user_id, created_at FROM ci_pipelines
), dated AS (
  SELECT e.*, e.created_at AT TIME ZONE 'UTC' AS happened, u.user_state,
         CAST(e.created_at AT TIME ZONE 'UTC' AS DATE) - CAST(u.created_at AT TIME ZONE 'UTC' AS DATE) AS days
  FROM entities e LEFT JOIN users u USING (user_id)
), placed AS (
  SELECT d.*, COALESCE(l.ultimate_parent_id, d.namespace_id) AS top_namespace_id
  FROM dated d LEFT JOIN {namespace_lineage} l USING (namespace_id)
)
SELECT md5(p.id || '-' || event_name) AS event_id, event_name,
       CASE WHEN event_name LIKE 'incident%' THEN 'monitor' WHEN event_name LIKE 'issue%' THEN 'plan'
            WHEN event_name LIKE 'merge%' THEN 'create' ELSE 'verify' END AS stage_name,
       happened AS event_created_at, project_id, p.namespace_id, top_namespace_id, user_id,
       CAST(days AS INTEGER) AS days_since_signup, COALESCE(r.plan_name, 'free') AS plan_at_event
FROM placed p LEFT JOIN {namespace_plan_runs} r
  ON r.namespace_id = top_namespace_id AND run_start <= happened AND (run_end IS NULL OR happened < run_end)
WHERE COALESCE(days, 0) >= 0 AND COALESCE(user_state, '') <> 'blocked'
