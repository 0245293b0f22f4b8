WITH d AS (SELECT DISTINCT * FROM deal_snapshots),
v AS (
  SELECT opportunity_id, snapshot_date, stage_name,
    CAST(CASE WHEN stage_name NOT IN ('Closed Won', 'Closed Lost', 'Disqualified') THEN COALESCE(net_arr, 0) ELSE 0 END AS DECIMAL(18,2)) AS open_net_arr
  FROM d
), w AS (
  SELECT *, LAG(open_net_arr) OVER x AS prev, LAG(stage_name) OVER x AS prev_stage
  FROM v WINDOW x AS (PARTITION BY opportunity_id ORDER BY snapshot_date, stage_name, open_net_arr)
)
SELECT opportunity_id, snapshot_date, stage_name, open_net_arr,
  CAST(COALESCE(prev, 0) AS DECIMAL(18,2)) AS previous_open_net_arr,
  CAST(open_net_arr - COALESCE(prev, 0) AS DECIMAL(18,2)) AS delta_net_arr,
  CASE WHEN prev IS NULL THEN 'created'
       WHEN stage_name IN ('Closed Won', 'Closed Lost', 'Disqualified') AND prev_stage NOT IN ('Closed Won', 'Closed Lost', 'Disqualified') THEN 'closed'
       ELSE 'changed' END AS reason
FROM w WHERE open_net_arr <> COALESCE(prev, 0)
