WITH RECURSIVE cur AS (
  SELECT * FROM staff_history
  QUALIFY ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, record_id DESC) = 1
), nodes AS (
  SELECT employee_id AS id, manager_id AS parent FROM cur WHERE employment_status = 'Active'
), n2 AS (SELECT id, CASE WHEN parent IN (SELECT id FROM nodes) THEN parent END AS parent FROM nodes),
walk(id, cur, up, done) AS (
  SELECT id, id, [id], false FROM n2
  UNION ALL
  SELECT w.id,
    CASE WHEN n.parent IS NULL OR list_contains(w.up, n.parent) THEN w.cur ELSE n.parent END,
    CASE WHEN n.parent IS NULL OR list_contains(w.up, n.parent) THEN w.up ELSE list_append(w.up, n.parent) END,
    n.parent IS NULL OR list_contains(w.up, n.parent)
  FROM walk w JOIN n2 n ON n.id = w.cur WHERE NOT w.done
), chains AS (SELECT id, cur AS top, up FROM walk WHERE done),
total AS (
  SELECT a AS id, COUNT(DISTINCT c.id) AS n FROM chains c, LATERAL unnest(c.up) t(a) WHERE a <> c.id GROUP BY 1
), direct AS (SELECT parent AS id, COUNT(*) AS n FROM nodes WHERE parent IS NOT NULL GROUP BY 1)
SELECT c.id AS employee_id, c.top AS top_manager_id, CAST(len(c.up) AS INTEGER) AS layer,
  COALESCE(d.n, 0) AS direct_reports, COALESCE(t.n, 0) AS total_reports
FROM chains c LEFT JOIN direct d ON d.id = c.id LEFT JOIN total t ON t.id = c.id
