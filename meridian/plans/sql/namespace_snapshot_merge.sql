WITH d AS (
  SELECT * FROM namespace_extracts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY namespace_id, uploaded_at ORDER BY updated_at DESC, namespace_name DESC, parent_id NULLS FIRST, plan_name NULLS FIRST, visibility_level NULLS FIRST, owner_id NULLS FIRST) = 1
), t AS (
  SELECT uploaded_at, ROW_NUMBER() OVER (ORDER BY uploaded_at) AS k FROM (SELECT DISTINCT uploaded_at FROM namespace_extracts)
), x AS (SELECT d.*, t.k FROM d JOIN t USING (uploaded_at)),
f AS (
  SELECT *, CASE WHEN LAG(k) OVER w IS NULL OR LAG(k) OVER w <> k - 1
      OR LAG(parent_id) OVER w IS DISTINCT FROM parent_id OR LAG(plan_name) OVER w IS DISTINCT FROM plan_name
      OR LAG(visibility_level) OVER w IS DISTINCT FROM visibility_level OR LAG(namespace_name) OVER w IS DISTINCT FROM namespace_name
      OR LAG(owner_id) OVER w IS DISTINCT FROM owner_id THEN 1 ELSE 0 END AS new_version
  FROM x WINDOW w AS (PARTITION BY namespace_id ORDER BY k)
), v AS (
  SELECT *, SUM(new_version) OVER (PARTITION BY namespace_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS ver FROM f
), g AS (
  SELECT namespace_id, ver, any_value(parent_id) AS parent_id, any_value(plan_name) AS plan_name,
    any_value(visibility_level) AS visibility_level, any_value(namespace_name) AS namespace_name,
    any_value(owner_id) AS owner_id, MIN(uploaded_at) AS valid_from, MAX(k) + 1 AS close_k
  FROM v GROUP BY 1, 2
)
SELECT g.namespace_id, g.parent_id, g.plan_name, g.visibility_level, g.namespace_name, g.owner_id,
  g.valid_from AT TIME ZONE 'UTC' AS valid_from, t.uploaded_at AT TIME ZONE 'UTC' AS valid_to
FROM g LEFT JOIN t ON t.k = g.close_k
