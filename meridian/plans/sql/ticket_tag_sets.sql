WITH t AS (
  SELECT *, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month FROM tickets WHERE organization_id IS NOT NULL
), tags AS (
  SELECT organization_id, month, tag, COUNT(*) AS n
  FROM (SELECT DISTINCT organization_id, month, ticket_id, unnest(tags) AS tag FROM t) GROUP BY 1, 2, 3
), tg AS (
  SELECT organization_id, month, list_sort(list(tag)) AS tags, map_from_entries(list((tag, n))) AS tag_counts FROM tags GROUP BY 1, 2
)
SELECT g.organization_id, g.month, g.tickets, COALESCE(tg.tags, []) AS tags, COALESCE(tg.tag_counts, MAP {}) AS tag_counts, g.ticket_list
FROM (SELECT organization_id, month, COUNT(*) AS tickets,
             array_to_string(CAST(list_sort(list(ticket_id)) AS VARCHAR[]), ',') AS ticket_list
      FROM t GROUP BY 1, 2) g
LEFT JOIN tg USING (organization_id, month)
