WITH n AS (SELECT work_item_id, unnest(notes) AS n FROM work_items),
m AS (
  SELECT work_item_id, n, unnest(regexp_extract_all(n.note, '@([^\s,@]*)', 1)) AS name FROM n WHERE NOT n.is_system
)
SELECT n.author_id AS author_id, u.user_id AS mentioned_user_id, COUNT(DISTINCT n.note_id) AS comments, COUNT(DISTINCT work_item_id) AS work_items,
       MIN(n.created_at) AT TIME ZONE 'UTC' AS first_at, MAX(n.created_at) AT TIME ZONE 'UTC' AS last_at
FROM m JOIN users u ON u.user_name = rtrim(m.name, '.:;!?)')
GROUP BY n.author_id, u.user_id
