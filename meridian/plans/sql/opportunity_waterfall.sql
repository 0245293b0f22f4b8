WITH d AS (
  SELECT DISTINCT * FROM deal_snapshots
  QUALIFY ROW_NUMBER() OVER (PARTITION BY opportunity_id, snapshot_date ORDER BY stage_name, net_arr, close_date) = 1
), span AS (SELECT MIN(snapshot_date) AS lo, MAX(snapshot_date) AS hi FROM d),
q AS (
  SELECT CAST(g AS DATE) AS qs, CAST(g + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS qe
  FROM span, LATERAL generate_series(
    CAST(date_trunc('month', lo) - to_months(((month(lo) - 2 + 12) % 12) % 3) AS DATE),
    CAST(date_trunc('month', hi) - to_months(((month(hi) - 2 + 12) % 12) % 3) AS DATE), INTERVAL 3 MONTH) t(g)
), ql AS (
  SELECT q.*, 'FY' || lpad(CAST((year(qs) + CASE WHEN month(qs) >= 2 THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0')
      || '-Q' || CAST((((month(qs) - 2 + 12) % 12) // 3) + 1 AS VARCHAR) AS fiscal_quarter FROM q
  WHERE EXISTS (SELECT 1 FROM d WHERE snapshot_date BETWEEN qs AND qe)
), sv AS (
  SELECT ql.fiscal_quarter, ql.qs, ql.qe, d.* FROM ql JOIN d ON d.snapshot_date <= ql.qs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ql.fiscal_quarter, d.opportunity_id ORDER BY d.snapshot_date DESC) = 1
), ev AS (
  SELECT ql.fiscal_quarter, ql.qs, ql.qe, d.* FROM ql JOIN d ON d.snapshot_date <= ql.qe
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ql.fiscal_quarter, d.opportunity_id ORDER BY d.snapshot_date DESC) = 1
), j AS (
  SELECT COALESCE(s.fiscal_quarter, e.fiscal_quarter) AS fiscal_quarter, COALESCE(s.qs, e.qs) AS qs, COALESCE(s.qe, e.qe) AS qe,
    s.opportunity_id AS s_id, s.stage_name AS s_stage, s.close_date AS s_close, s.net_arr AS s_arr, s.sales_segment AS s_seg,
    e.opportunity_id AS e_id, e.stage_name AS e_stage, e.close_date AS e_close, e.created_date AS e_created, e.net_arr AS e_arr,
    e.sales_segment AS e_seg
  FROM sv s FULL JOIN ev e ON s.fiscal_quarter = e.fiscal_quarter AND s.opportunity_id = e.opportunity_id
), b AS (
  SELECT *,
    CASE WHEN s_id IS NOT NULL AND s_stage NOT IN ('Closed Won', 'Closed Lost', 'Disqualified') AND s_close BETWEEN qs AND qe THEN 'starting'
         WHEN e_id IS NOT NULL AND e_created BETWEEN qs AND qe THEN 'created'
         WHEN e_id IS NOT NULL AND e_close BETWEEN qs AND qe THEN 'pulled_in' END AS entry,
    CASE WHEN e_stage = 'Closed Won' THEN 'won'
         WHEN e_stage IN ('Closed Lost', 'Disqualified') THEN 'lost'
         WHEN e_stage NOT IN ('Closed Won', 'Closed Lost', 'Disqualified') AND e_close > qe THEN 'slipped'
         WHEN e_stage NOT IN ('Closed Won', 'Closed Lost', 'Disqualified') AND e_close BETWEEN qs AND qe THEN 'ending' END AS exit
  FROM j
), rows AS (
  SELECT fiscal_quarter, COALESCE(e_seg, s_seg) AS sales_segment, entry AS bucket,
         CASE WHEN entry = 'starting' THEN s_arr ELSE e_arr END AS net_arr
  FROM b WHERE entry IS NOT NULL
  UNION ALL
  SELECT fiscal_quarter, COALESCE(e_seg, s_seg), exit, e_arr FROM b WHERE entry IS NOT NULL AND exit IS NOT NULL
  UNION ALL
  SELECT fiscal_quarter, e_seg, 'value_change', e_arr - s_arr FROM b WHERE entry = 'starting' AND e_arr <> s_arr
)
SELECT fiscal_quarter, sales_segment, bucket, CAST(SUM(net_arr) AS DECIMAL(18,2)) AS net_arr, COUNT(*) AS opportunities
FROM rows GROUP BY 1, 2, 3
