WITH RECURSIVE latest AS (
  SELECT * FROM namespace_extracts WHERE uploaded_at = (SELECT MAX(uploaded_at) FROM namespace_extracts)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY namespace_id ORDER BY updated_at DESC, namespace_name) = 1
), nodes AS (
  SELECT namespace_id AS id, parent_id AS parent,
         parent_id IS NOT NULL AND parent_id NOT IN (SELECT namespace_id FROM latest) AS missing
  FROM latest
), walk(id, cur, up, done, cyc) AS (
  SELECT id, id, [id], false, false FROM nodes
  UNION ALL
  SELECT w.id,
    CASE WHEN n.parent IS NULL OR n.missing OR list_contains(w.up, n.parent) THEN w.cur ELSE n.parent END,
    CASE WHEN n.parent IS NULL OR n.missing OR list_contains(w.up, n.parent) THEN w.up ELSE list_append(w.up, n.parent) END,
    n.parent IS NULL OR n.missing OR list_contains(w.up, n.parent),
    n.parent IS NOT NULL AND NOT n.missing AND list_contains(w.up, n.parent)
  FROM walk w JOIN nodes n ON n.id = w.cur
  WHERE NOT w.done
)
SELECT w.id AS namespace_id, list_reverse(w.up)[1] AS ultimate_parent_id, list_reverse(w.up) AS lineage,
  CAST(len(w.up) - 1 AS INTEGER) AS depth, w.cyc AS in_cycle, n.missing AS parent_missing
FROM walk w JOIN nodes n ON n.id = w.id WHERE w.done
