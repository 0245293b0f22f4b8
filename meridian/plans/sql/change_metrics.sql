WITH m AS (
  SELECT *, list_sort(list_distinct(list_transform(list_filter(labels, lambda x: x IS NOT NULL), lambda x: lower(x)))) AS l
  FROM work_items
  WHERE item_type = 'MergeRequest' AND author_id NOT IN (SELECT user_id FROM users WHERE user_state = 'blocked')
)
SELECT work_item_id AS merge_request_id, project_id, author_id,
       CAST(floor(epoch(merged_at) / 3600) - floor(epoch(created_at) / 3600) AS BIGINT) AS hours_to_merge,
       COALESCE(array_to_string(l, '|'), '') AS labels,
       COALESCE(list_contains(l, 'community contribution'), false) AS is_community_contribution,
       COALESCE(len(regexp_extract_all(description, '[-+*.0-9] \[[ xX]\]')), 0) AS total_tasks,
       COALESCE(len(regexp_extract_all(description, '[-+*.0-9] \[[xX]\]')), 0) AS completed_tasks
FROM m
