WITH d AS (
  SELECT DISTINCT *,
    year(close_date) + CASE WHEN month(close_date) >= 2 THEN 1 ELSE 0 END AS fy,
    (((month(close_date) - 2 + 12) % 12) // 3) + 1 AS fq
  FROM deal_snapshots
), q AS (
  SELECT *, 'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '-Q' || CAST(fq AS VARCHAR) AS fiscal_quarter,
    CAST(date_trunc('month', close_date) - to_months(((month(close_date) - 2 + 12) % 12) % 3) AS DATE) AS qs
  FROM d
)
SELECT fiscal_quarter, snapshot_date,
  CAST(COALESCE(SUM(net_arr) FILTER (WHERE stage_name NOT IN ('Closed Won', 'Closed Lost', 'Disqualified')), 0) AS DECIMAL(18,2)) AS open_net_arr,
  CAST(COALESCE(SUM(net_arr) FILTER (WHERE stage_name = 'Closed Won'), 0) AS DECIMAL(18,2)) AS booked_net_arr,
  COUNT(*) FILTER (WHERE stage_name NOT IN ('Closed Won', 'Closed Lost', 'Disqualified')) AS open_deals,
  COUNT(*) FILTER (WHERE stage_name = 'Closed Won') AS booked_deals
FROM q
WHERE snapshot_date >= qs - INTERVAL 6 MONTH AND snapshot_date < qs + INTERVAL 3 MONTH
GROUP BY 1, 2
