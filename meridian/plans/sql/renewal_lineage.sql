WITH RECURSIVE subs AS (SELECT subscription_name AS name, MIN(term_start_date) AS first_start FROM charges GROUP BY 1),
links AS (
  SELECT DISTINCT c.subscription_name AS pred, trim(s) AS succ
  FROM charges c, LATERAL unnest(string_split(COALESCE(c.renewal_subscription_names, ''), ',')) t(s)
  WHERE trim(s) <> '' AND trim(s) <> c.subscription_name AND trim(s) IN (SELECT name FROM subs)
), chosen AS (
  SELECT l.succ AS name, arg_min(l.pred, (p.first_start, l.pred)) AS parent
  FROM links l JOIN subs p ON p.name = l.pred GROUP BY 1
), nodes AS (SELECT s.name AS id, c.parent FROM subs s LEFT JOIN chosen c ON c.name = s.name),
walk(id, cur, up, done) AS (
  SELECT id, id, [id], false FROM nodes
  UNION ALL
  SELECT w.id,
    CASE WHEN n.parent IS NULL OR list_contains(w.up, n.parent) THEN w.cur ELSE n.parent END,
    CASE WHEN n.parent IS NULL OR list_contains(w.up, n.parent) THEN w.up ELSE list_append(w.up, n.parent) END,
    n.parent IS NULL OR list_contains(w.up, n.parent)
  FROM walk w JOIN nodes n ON n.id = w.cur WHERE NOT w.done
), final AS (SELECT id, cur AS root, up FROM walk WHERE done),
succ AS (SELECT pred, COUNT(DISTINCT succ) AS n FROM links GROUP BY 1)
SELECT f.id AS subscription_name, f.root AS root_subscription_name, CAST(len(f.up) - 1 AS INTEGER) AS depth,
  date_trunc('month', r.first_start)::DATE AS cohort_month, CAST(COALESCE(s.n, 0) AS INTEGER) AS successor_count
FROM final f JOIN subs r ON r.name = f.root LEFT JOIN succ s ON s.pred = f.id
