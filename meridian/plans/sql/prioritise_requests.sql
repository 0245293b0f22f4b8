WITH deals AS (
  SELECT * FROM deal_snapshots
  QUALIFY ROW_NUMBER() OVER (PARTITION BY opportunity_id ORDER BY snapshot_date DESC, net_arr DESC NULLS LAST) = 1
), l AS (
  SELECT work_item_id, weight, unnest(request_links) AS l FROM work_items WHERE state = 'opened' AND item_type = 'Issue'
), named AS (
  SELECT l.work_item_id, weight, l.l, COALESCE(l.l.account_id, t.organization_id, d.account_id) AS account_id, COALESCE(d.net_arr, 0)::DOUBLE AS n
  FROM l LEFT JOIN tickets t ON t.ticket_id = l.l.ticket_id LEFT JOIN deals d ON d.opportunity_id = l.l.opportunity_id
  WHERE l.l.opportunity_id IS NULL OR d.stage_name NOT IN ('Closed Won', 'Closed Lost', 'Disqualified')
), latest AS (
  SELECT * FROM named WHERE account_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY work_item_id, account_id, l.opportunity_id, l.ticket_id ORDER BY l.updated_at DESC, l.link_id DESC) = 1
), arr AS (
  SELECT account_id, SUM(arr)::DOUBLE AS arr FROM {arr_mart} WHERE mrr_month = DATE '2024-01-01' GROUP BY 1
), w AS (
  SELECT x.*, COALESCE(arr.arr, 0) AS a, COALESCE(l.request_priority, 1) AS w,
         CASE WHEN n + a = 0 THEN 0 ELSE w * n / (n + a) END AS g, CASE WHEN n + a = 0 THEN 0 ELSE w * a / (n + a) END AS r
  FROM latest x LEFT JOIN arr USING (account_id)
), s AS (
  SELECT *, SUM(g) OVER (PARTITION BY account_id, l.opportunity_id) AS gs, SUM(r) OVER (PARTITION BY account_id) AS rs FROM w
)
SELECT work_item_id AS issue_id, COUNT(*) AS links,
       SUM(CASE WHEN gs = 0 OR l.opportunity_id IS NULL THEN 0 ELSE n * g / gs END) AS growth_score,
       SUM(CASE WHEN rs = 0 THEN 0 ELSE a * r / rs END) AS retention_score,
       growth_score + retention_score AS priority_score,
       CASE WHEN any_value(weight) <> 0 THEN priority_score / any_value(weight) END AS weighted_score
FROM s GROUP BY work_item_id
