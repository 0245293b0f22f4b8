WITH s AS (
  SELECT opportunity_id, snapshot_date, created_date,
    list_position(['0-Qualify', '1-Discover', '2-Scope', '3-Evaluate', '4-Propose', '5-Negotiate', '6-Sign', 'Closed Won'], stage_name) - 1 AS idx
  FROM deal_snapshots
), reached AS (
  SELECT opportunity_id, k, MIN(snapshot_date) AS on_day
  FROM s, LATERAL generate_series(0, idx) t(k) WHERE idx >= 0 GROUP BY 1, 2
), c AS (
  SELECT opportunity_id, MIN(created_date) AS created_date FROM deal_snapshots GROUP BY 1
), q AS (
  SELECT opportunity_id,
    'FY' || lpad(CAST((year(created_date) + CASE WHEN month(created_date) >= 2 THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0')
      || '-Q' || CAST((((month(created_date) - 2 + 12) % 12) // 3) + 1 AS VARCHAR) AS fiscal_quarter
  FROM c
), per AS (
  SELECT q.fiscal_quarter, r.k, r.on_day, n.on_day AS next_day
  FROM reached r JOIN q USING (opportunity_id)
  LEFT JOIN reached n ON n.opportunity_id = r.opportunity_id AND n.k = r.k + 1
), agg AS (
  SELECT fiscal_quarter, k, COUNT(*) AS reached, COUNT(next_day) AS converted_next,
         quantile_cont(next_day - on_day, 0.5) AS median_days_to_next
  FROM per GROUP BY 1, 2
), grid AS (SELECT DISTINCT fiscal_quarter, t.k FROM q, LATERAL generate_series(0, 7) t(k))
SELECT g.fiscal_quarter,
  ['0-Qualify', '1-Discover', '2-Scope', '3-Evaluate', '4-Propose', '5-Negotiate', '6-Sign', 'Closed Won'][g.k + 1] AS stage_name,
  COALESCE(reached, 0) AS reached, COALESCE(converted_next, 0) AS converted_next,
  CASE WHEN g.k < 7 AND reached > 0 THEN round(converted_next / reached, 4) END AS conversion_rate,
  CAST(median_days_to_next AS DOUBLE) AS median_days_to_next
FROM grid g LEFT JOIN agg a USING (fiscal_quarter, k)
